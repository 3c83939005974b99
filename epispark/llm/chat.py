"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all preceding turns
are its context, and only that reply is trainable.  Turns are written as
``<|im_start|>role``, newline, text, ``<|im_end|>``, newline.  Inside texts and
roles a backslash goes between ``<`` and ``|`` (after those already there), so
no text can open or close a turn and the original reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.llm.rows import column

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def training_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text") -> DataFrame:
    """One row per assistant turn, with the formatted text up to and including it.

    Columns: ``conv_id``, ``target`` (position of the last turn, from 1),
    ``text``, ``loss_start`` and ``loss_length`` (the trainable characters, in
    code points from 0) and ``is_last`` (the conversation ends here).  Turns
    after the last reply form one more example with nothing trainable, so that
    no turn is lost.

    Rows are ordered by turn, then role and text, nulls first; null roles and
    texts are empty, repeated rows stay, and rows without a conversation id form
    one conversation.  Other columns are ignored.  The texts of one conversation
    must fit a task's memory; they are gathered once, and examples are made from
    them one at a time.
    """
    empty = F.lit("")
    ordered = F.struct(column(turn).alias("turn"), F.coalesce(column(role), empty).alias("role"),
                       F.coalesce(column(text), empty).alias("text"))
    header = lambda t: F.concat(F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")),
                       lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    conversations = (turns.groupBy(column(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(ordered)).alias("turns"))
                     .select("conv_id", F.transform("turns", lambda t: F.struct(
                         header(t).alias("header"), escaped(t["text"]).alias("body"),
                         (t["role"] == "assistant").alias("trains"))).alias("parts"), replies.alias("replies"))
                     .withColumn("blocks", F.transform("parts", lambda p: F.concat(p["header"], p["body"], F.lit(END)))))
    last = F.element_at("parts", F.col("target"))
    body = F.length(last["body"])
    return (conversations.withColumn("target", F.explode("replies"))
            .select("conv_id", "target", F.array_join(F.slice("blocks", F.lit(1), F.col("target")), "").alias("text"),
                    body.alias("body"), last["trains"].alias("trains"),
                    (F.col("target") == F.size("parts")).alias("is_last"))
            .select("conv_id", "target", "text",
                    (F.length("text") - F.length(F.lit(END)) - F.col("body")).alias("loss_start"),
                    F.when(F.col("trains"), F.col("body")).otherwise(0).alias("loss_length"), "is_last"))


def turns_of(text: Column) -> Column:
    """Read the turns back from a formatted text: an array of structs of role and text."""
    blocks = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda b: b != "")
    def parse(block):
        role = F.substring_index(block, "\n", 1)
        inner = F.substring(block, F.length(role) + 2, F.length(block))
        name = F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit(LINE), F.lit("\n"))
        return F.struct(unescaped(name).alias("role"), unescaped(inner).alias("text"))
    return F.transform(blocks, parse)


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, figures and digests of what its examples hold once unescaped.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` all trainable text in turn order.
    """
    trained = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    gathered = (examples.select("conv_id", F.struct("target", trained.alias("text")).alias("reply"),
                                F.length("text").cast("long").alias("chars"), F.when(F.col("is_last"), F.col("text")).alias("whole"))
                .groupBy("conv_id").agg(F.sort_array(F.collect_list("reply")).alias("replies"),
                                        F.sum("chars").alias("formatted_chars"), F.max("whole").alias("whole")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (gathered.withColumn("turns", turns_of(F.col("whole")))
            .withColumn("loss", F.array_join(F.transform("replies", lambda r: r["text"]), ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
