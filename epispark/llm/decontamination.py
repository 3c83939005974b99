"""Benchmark decontamination: find and remove test passages in training documents.

The benchmark's windows of ``width`` consecutive words form a hash set that is
broadcast when its measured size allows.  A window found in a document always
holds one shorter word group that starts at a multiple of the stride, so only
every few words of a document are looked up; around each hit the full windows
are compared word by word.  All of it is built-in column expressions, and only
hits and one narrow row per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.llm.rows import broadcast_if_small, column, other_columns, row_hash

WINDOW_WORDS = 13
# A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP_AND_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*" + WORD

RESULTS = ["n_words", "n_hit", "n_items", "items", "hit_spans", "contaminated"]


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters; null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame, item_id: str, item_text: str, width: int) -> DataFrame:
    """One row per distinct window: its length in words, text and the items that hold it."""
    items = benchmark.select(column(item_id).alias("item"), words(ascii_lower(column(item_text))).alias("w"))
    return (items.where(F.size("w") > 0)
            .withColumn("m", F.least(F.size("w"), F.lit(width)))
            .select("item", "m", "w", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("m") + 1)).alias("at"))
            .groupBy("m", F.array_join(F.slice("w", F.col("at"), F.col("m")), " ").alias("window"))
            .agg(F.collect_set("item").alias("window_items")))


def _group_words(m):
    """Length of the looked-up word group for windows of m words; the stride is m minus this plus 1."""
    return m // 2 + 1 if isinstance(m, int) else F.floor(m / 2).cast("int") + 1


def _group_key(m: Column, text: Column) -> Column:
    return F.xxhash64(m, F.lower(text))


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    def step(done, span):
        last = F.element_at(done, -1)
        return F.when((F.size(done) == 0), F.array(span)).when(
            span["from"] <= last["to"],
            F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))),
                     F.array(F.struct(last["from"].alias("from"), F.greatest(last["to"], span["to"]).alias("to"))))
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), step)


def _covered(spans: Column) -> Column:
    """Number of positions under any of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["to"] - F.greatest(s["from"], acc["to"]), F.lit(0))).alias("n"),
            F.greatest(acc["to"], s["to"]).alias("to")),
        lambda acc: acc["n"])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", width: int = WINDOW_WORDS,
                       hit_share: int = HIT_SHARE) -> DataFrame:
    """Add to every document which of its words occur in benchmark windows.

    A window is ``width`` consecutive words of an item, or all its words when it
    has fewer.  Results: ``n_words``, ``n_hit`` (words inside any window found),
    ``n_items`` and ``items`` (items with a window found), ``hit_spans`` (word
    positions from 0, end exclusive) and ``contaminated`` (``n_hit`` is over 0
    and at least one word in ``hit_share``).

    Null and empty texts have no words and are clean; an empty benchmark leaves
    every document clean; repeated rows come back as often as they came; input
    columns named like a result are replaced by it.
    """
    windows = benchmark_windows(benchmark, item_id, item_text, width)
    lengths = sorted(r["m"] for r in windows.select("m").distinct().collect())  # at most `width` numbers
    kept = other_columns(docs, RESULTS)
    carried = {name: f"c{i}" for i, name in enumerate(kept)}

    # A probe packs a window length and a word position into one number; 0 stands for the document itself.
    base = width + 1
    n = F.size("w")
    probes = [F.array(F.lit(0))] + [
        F.when(n >= m, F.sequence(F.lit(base + m), (n - _group_words(m) + 1) * base + m,
                                  F.lit((m - _group_words(m) + 1) * base))).otherwise(F.array().cast("array<int>"))
        for m in lengths]
    m, q = F.col("probe") % base, F.floor(F.col("probe") / base).cast("int")
    size = _group_words(m)
    first = F.greatest(q - (m - size), F.lit(1))
    looked_up = (docs.select(row_hash(docs).alias("row"), words(column(text)).alias("w"),
                             *[column(k).alias(v) for k, v in carried.items()])
                 .withColumn("probe", F.explode(F.concat(*probes)))
                 .select("row", "probe", n.alias("n_words"),
                         *[F.when(F.col("probe") == 0, F.col(v)).alias(v) for v in carried.values()],
                         m.alias("m"), first.alias("first"),
                         _group_key(m, F.array_join(F.slice("w", F.greatest(q, F.lit(1)), size), " ")).alias("key"),
                         F.slice("w", first, F.greatest(q - first + m, F.lit(0))).alias("near"))
                 ) if lengths else docs.select(
        row_hash(docs).alias("row"), F.lit(0).alias("probe"), F.size(words(column(text))).alias("n_words"),
        *[column(k).alias(v) for k, v in carried.items()], F.lit(0).alias("m"), F.lit(0).alias("first"),
        F.lit(0).cast("long").alias("key"), F.array().cast("array<string>").alias("near"))

    parts = F.split("window", " ")
    groups = (windows.select("m", parts.alias("w"),
                             F.explode(F.sequence(F.lit(1), F.col("m") - _group_words(F.col("m")) + 1)).alias("at"))
              .select(_group_key(F.col("m"), F.array_join(F.slice("w", F.col("at"), _group_words(F.col("m"))), " "))
                      .alias("key"))
              .distinct().withColumn("known", F.lit(True)))
    near = (looked_up.join(broadcast_if_small(groups), "key", "left")
            .where((F.col("probe") == 0) | F.col("known")))

    # Around a known group, every window that may hold it is compared in full.
    last = F.size("near") - F.col("m") + 1
    starts = F.when((F.col("probe") > 0) & (last >= 1), F.sequence(F.lit(1), last)).otherwise(F.array(F.lit(0)))
    at = F.col("at")
    candidates = near.withColumn("at", F.explode(starts)).withColumn(
        "window", F.when(at > 0, ascii_lower(F.array_join(F.slice("near", F.greatest(at, F.lit(1)), F.col("m")), " "))))
    found = (candidates.drop("near", "key", "known")
             .join(broadcast_if_small(windows), ["m", "window"], "left")
             .where((F.col("probe") == 0) | F.col("window_items").isNotNull()))

    start = F.col("first") + at - 2
    span = F.when(at > 0, F.struct(start.alias("from"), (start + F.col("m")).alias("to")))
    marked = found.groupBy("row", "n_words").agg(
        F.sum(F.when(F.col("probe") == 0, 1).otherwise(0)).cast("int").alias("copies"),
        F.collect_set(span).alias("spans"), F.collect_set("window_items").alias("sets"),
        *[F.first(v, ignorenulls=True).alias(v) for v in carried.values()])
    hit = _covered(F.col("spans"))
    return (marked.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .withColumn("hits", hit).withColumn("found_items", F.array_distinct(F.flatten("sets")))
            .select(*[F.col(v).alias(k) for k, v in carried.items()],
                    F.col("n_words").cast("long").alias("n_words"), F.col("hits").alias("n_hit"),
                    F.size("found_items").cast("long").alias("n_items"), F.col("found_items").alias("items"),
                    _merged(F.col("spans")).alias("hit_spans"),
                    ((F.col("hits") > 0) & (hit_share * F.col("hits") >= F.col("n_words"))).alias("contaminated")))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, text: str = "text",
                         **options) -> DataFrame:
    """Drop contaminated documents, or with ``spans_only`` cut the found words from every text.

    A cut word goes together with the separators before it.  The columns are
    those of the input.
    """
    names = docs.columns
    packed = docs.select(F.struct(*[column(c) for c in names]).alias("doc"), column(text).alias("body"))
    marked = mark_contamination(packed, benchmark, text="body", **options)
    if not spans_only:
        return marked.where(~F.col("contaminated")).select("doc.*")
    pieces = F.regexp_extract_all(F.col("body"), F.lit(GAP_AND_WORD), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists(F.col("hit_spans"), lambda s: (i >= s["from"]) & (i < s["to"])))
    tail = F.expr("substring(body, length(array_join(pieces, '')) + 1)")
    cut = (marked.withColumn("pieces", pieces)
           .withColumn("cut", F.when(F.col("n_hit") > 0, F.concat(F.array_join(kept, ""), tail))
                       .otherwise(F.col("body"))))
    return cut.select(*[F.col("cut").alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in names])


def contamination_report(marked: DataFrame) -> DataFrame:
    """The per-document figures with a digest of the item ids, sorted as text."""
    ids = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return marked.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), "contaminated")

