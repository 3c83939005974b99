"""Merkle manifest of a dataset: a digest for every row, one root, and a proof that ties each row to it.

Rows are leaves, ordered inside their tree (one per language, say), and every
``FANOUT`` consecutive nodes have one parent.  Leaves are first packed into
aligned blocks, whose lower levels are hashed in one task each.  The blocks then
climb by a butterfly exchange: in round r the up to ``FANOUT`` blocks whose
numbers differ only in digit r swap the roots of their subtrees, and each hashes
the common ancestor for itself.  After the last round every block holds the root
and all siblings on the way to it, and nothing has to be passed down.  A group
never has more than ``FANOUT`` members, however large a tree is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.llm.rows import broadcast_if_small, column, other_columns
from epispark.session import ship_package

FANOUT = 8
# Levels hashed inside a block: it holds FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 4
STEPS = "array<struct<place: int, siblings: string>>"


def digest_of(*values: str | Column) -> Column:
    """Hex digest of some values: each as its length in bytes, a colon and its text, null as ``-``."""
    texts = [(column(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: str | Column, steps: str | Column) -> Column:
    """The root that a leaf and its proof lead to: equal to the stored one only for an unchanged row."""
    def parent(node: Column, step: Column) -> Column:
        left = step["place"] * 64
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), left), node, F.substr(step["siblings"], left + 1)), 256)

    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf, parent)


def proof_text(steps: str | Column) -> Column:
    """All siblings of a proof, level by level and left to right."""
    return F.array_join(F.transform(steps, lambda s: s["siblings"]), "")


def _levels(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block on every level; a lone node of a whole tree has no parent."""
    out = [leaves]
    for _ in range(levels):
        nodes = out[-1]
        out.append([sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)])
    return out


def _height(nodes: int) -> int:
    """Levels above the leaves of a tree of this many."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // FANOUT), height + 1
    return height


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, each row's position in its tree, and ``total``, the tree's number of rows."""
    # Row numbers are part of the sort key, so that many equal rows spread over tasks too.
    keys = ["tree", *order, "leaf", "row"]
    ordered = rows.withColumn("row", F.monotonically_increasing_id())
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row")
    # Numbers made after the sort hold the task in their upper bits and count up inside it.
    numbered = ordered.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("number", 33)
    runs = numbered.groupBy("tree", task.alias("task")).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "task", "first", F.sum("n").over(tree).alias("total"),
                       (F.sum("n").over(tree.orderBy("task")) - F.col("n")).alias("before"))
    return (numbered.withColumn("task", task).join(broadcast_if_small(runs), ["tree", "task"])
            .withColumn("at", F.col("number") - F.col("first") + F.col("before")).drop("number", "task", "first", "before"))


def _climb(blocks: DataFrame, levels: int) -> DataFrame:
    """Add to every block (tree, block, total, node) its ``upper`` steps; ``node`` becomes the tree's root."""
    size = FANOUT ** levels
    count = F.ceil(F.col("total") / size)
    state = blocks.withColumn("blocks", count).withColumn("upper", F.array().cast(STEPS))
    most = state.agg(F.max("blocks")).first()[0] or 0
    span = 1
    while span < most:
        low, high, digit = F.col("block") % span, F.floor(F.col("block") / (span * FANOUT)), F.floor(F.col("block") / span) % FANOUT
        # The last subtree may have fewer blocks than its siblings; they also meet the partners of those it lacks.
        last = F.floor((F.col("blocks") - 1) / span)
        short = F.col("blocks") - last * span
        alone = (F.floor(F.col("block") / span) != last) | (digit == 0) | (short == span)
        meets = F.when(alone, F.array(low)).otherwise(F.sequence(low, F.lit(span - 1).cast("long"), short))
        sent = state.select("*", high.alias("high"), digit.cast("int").alias("digit"), low.alias("own"), F.explode(meets).alias("low"))
        group = Window.partitionBy("tree", "high", "low")
        swapped = (sent.withColumn("run", F.sort_array(F.collect_list(F.struct("digit", "node")).over(group)))
                   .where("low = own"))
        nodes = F.transform("run", lambda m: m["node"])
        others = F.transform(F.filter("run", lambda m: m["digit"] != F.col("digit")), lambda m: m["node"])
        step = F.struct(F.col("digit").alias("place"), F.array_join(others, "").alias("siblings"))
        rises = F.ceil(F.col("blocks") / span) > 1
        state = swapped.select(
            "tree", "block", "total", "blocks",
            F.when(rises, F.sha2(F.array_join(nodes, ""), 256)).otherwise(F.col("node")).alias("node"),
            F.when(rises, F.concat("upper", F.array(step))).otherwise(F.col("upper")).alias("upper"))
        span *= FANOUT
    return state.select("tree", "block", "node", "upper")


def _trees(rows: DataFrame, order: list[str], levels: int) -> tuple[DataFrame, DataFrame]:
    """Packed blocks of the rows (tree, leaf and others), and what each learnt by climbing."""
    size = FANOUT ** levels
    kept = [c for c in rows.columns if c != "tree"]
    packed = (_placed(rows, order).groupBy("tree", F.floor(F.col("at") / size).alias("block"), "total")
              .agg(F.sort_array(F.collect_list(F.struct("at", *kept))).alias("rows")).checkpoint())

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_levels(leaves, min(levels, _height(total)))[-1][0]
                     for leaves, total in zip(batch.column(3).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(nodes, pa.string())], ["tree", "block", "total", "node"])

    roots = (packed.select("tree", "block", "total", F.col("rows.leaf")).mapInArrow(top, "tree string, block long, total long, node string"))
    return packed, _climb(roots, levels).checkpoint()


def _proofs(packed: DataFrame, climbed: DataFrame, levels: int) -> DataFrame:
    """Every row with its ``steps`` to the root ``node`` of its tree."""
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                rows = one.column(3).flatten()
                own = _levels(rows.field("leaf").to_pylist(), min(levels, _height(one.column(2)[0].as_py())))
                places, siblings = [], []
                for at in range(len(rows)):
                    for level in own[:-1]:
                        first = at - at % FANOUT
                        places.append(at - first)
                        siblings.append("".join(level[first:at] + level[at + 1:first + FANOUT]))
                        at //= FANOUT
                steps = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(siblings, pa.string())], ["place", "siblings"])
                ends = pa.array(range(0, len(places) + 1, len(own) - 1) if len(own) > 1 else [0] * (len(rows) + 1), pa.int32())
                repeated = [one.column(c).take(pa.array([0] * len(rows))) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*repeated, rows, pa.ListArray.from_arrays(ends, steps)], ["tree", "block", "row", "steps"])

    row = packed.schema["rows"].dataType.elementType.simpleString()
    lower = packed.select("tree", "block", "total", "rows").mapInArrow(prove, f"tree string, block long, row {row}, steps {STEPS}")
    return (lower.join(broadcast_if_small(climbed), ["tree", "block"])
            .select("tree", "row.*", F.concat("steps", "upper").alias("steps"), "node").drop("at"))


def merkle_manifest(leaves: DataFrame, tree: str = "lang", order: str = "doc_id", leaf: str = "leaf",
                    levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to rows that hold their digest in the column ``leaf``.

    Each value of ``tree`` has a tree of its own, over its rows in ascending
    ``order``; their subroots, ordered by that value (null first, by bytes), are
    the leaves of the last one.  A parent is the digest of its children's joined
    hex digests; the last run of a level may be shorter, and a single node left
    over is the root.  ``steps`` go from the leaf to ``root``: the row's place in
    each run and the other nodes of the run.

    Null values count as values and come first; rows of equal order stand by
    their digest, and repeated rows are leaves of their own.  An empty table
    gives no rows.  Input columns named like a result are replaced.  Only the
    given columns travel, so pass digests instead of long texts.
    """
    ship_package(leaves.sparkSession)
    kept = other_columns(leaves, ["subroot", "root", "steps"])
    name = F.coalesce(F.concat(F.lit("="), column(tree).cast("string")), F.lit(""))
    rows = leaves.select(name.alias("tree"), column(leaf).alias("leaf"), column(order).alias("place"),
                         F.struct(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)]).alias("input"))
    packed, climbed = _trees(rows, ["place"], levels)
    tops = climbed.groupBy("tree").agg(F.first("node").alias("leaf")).select(F.lit("").alias("tree"), "leaf", F.col("tree").alias("name"))
    upper = _proofs(*_trees(tops, ["name"], levels), levels).select(F.col("name").alias("tree"), F.col("steps").alias("above"), F.col("node").alias("root"))
    proved = _proofs(packed, climbed, levels).join(broadcast_if_small(upper), "tree")
    return proved.select(*[F.col(f"input.c{i}").alias(c) for i, c in enumerate(kept)], F.col("node").alias("subroot"), "root",
                         F.concat("steps", "above").alias("steps"))
