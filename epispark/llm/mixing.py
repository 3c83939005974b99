"""Mixing sources to target weights with hash thresholds.

Each document has a fixed hash.  The words of every source are summed by hash
bucket; the running sum finds the bucket in which the source's budget ends, and
only that bucket is summed again on the next bits, down to a single hash.  Every
document below the threshold then joins the mix once more than those above it,
so no document is sorted or moved to decide.  Only the thousand or so documents
around a threshold are weighed one by one, so that a very long one among them does
not make its source miss the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epispark.llm.rows import broadcast_if_small, column, other_columns

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BITS, LEVELS = 12, 5
# About this many documents around a source's threshold are weighed one by one.
WEIGHED = 1000

RESULTS = ["size", "source_size", "target", "copies", "taken"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE,
                   repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's target: its weighted part of the budget, at most ``repeats`` times its size.

    What a full source cannot take is shared again by weight.  In the order in
    which sources fill up, the level each would leave to the rest is highest for
    the first one that does not fill; that level times its weight is a target.
    The table has one row per source.
    """
    by_name = W.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = repeats * F.col("source_size")
    filling = W.orderBy(F.col("limit") / F.col("weight"), "source")
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    after = filling.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy()
    level = ((share * F.col("all_sizes") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (totals.withColumn("weight", weight).withColumn("limit", limit.cast("double"))
            .withColumn("all_sizes", F.sum("source_size").over(everything))
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "n_marks",
                    F.least(F.col("limit"), F.col("weight") * F.col("level")).alias("target")))


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often every document is taken and the hash below which it is taken once more.

    ``sized`` has source, mark (a hash of BITS * LEVELS bits) and size.
    """
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = (targets.withColumn("times", times)
              .withColumn("need", F.col("target") - F.col("times") * F.col("source_size")))
    edge = budget.select("source", F.lit(0).cast("long").alias("prefix"), F.col("need"))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        inside = (sized.alias("s").join(
            edge.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source"))
            & (F.shiftright("s.mark", shift + BITS) == F.col("e.prefix")))
            .groupBy("s.source", F.shiftright("s.mark", shift).alias("prefix"), "e.need")
            .agg(F.sum("s.size").alias("size")))
        upto = F.sum("size").over(W.partitionBy("source").orderBy("prefix"))
        edge = (inside.withColumn("upto", upto)
                .where((F.col("upto") > F.col("need")) & (F.col("upto") - F.col("size") <= F.col("need")))
                .select("source", "prefix", (F.col("need") - F.col("upto") + F.col("size")).alias("need"), "size"))
    return (budget.alias("b").join(edge.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")), "left")
            .select("b.source", "b.source_size", "b.n_marks", "b.target", "b.times", F.coalesce("e.prefix", F.lit(0)).alias("threshold"),
                    F.coalesce("e.need", F.lit(0.0)).alias("need")))


def settle_boundaries(sized: DataFrame, limits: DataFrame) -> DataFrame:
    """Decide the documents around each threshold so that the source comes near its target.

    Documents below ``threshold`` are taken once more, as are those up to ``end``
    whose hashes are in ``chosen``.  From the longest to the shortest, each of
    these is taken if that keeps the taken share of the words seen so far nearer to
    the share wanted, so long and short documents are taken alike and what one
    misses the next ones make up.  The range of hashes holds about ``WEIGHED`` of
    the source's documents, whatever its size.
    """
    hashes = 1 << BITS * LEVELS
    half = F.ceil(F.least(F.lit(1.0), F.lit(WEIGHED / 2) / F.greatest("n_marks", F.lit(1))) * hashes).cast("long")
    ranges = (limits.where("need > 0").withColumn("start", F.greatest(F.col("threshold") - half, F.lit(0)))
              .withColumn("end", F.col("threshold") + half))
    near = (sized.alias("s").join(
        broadcast_if_small(ranges).alias("r"), F.col("s.source").eqNullSafe(F.col("r.source"))
        & (F.col("s.mark") >= F.col("r.start")) & (F.col("s.mark") < F.col("r.end")) & (F.col("s.size") > 0))
        .groupBy("r.source", "r.need", "r.threshold", "r.start", "r.end", "s.mark").agg(F.sum("s.size").cast("double").alias("size"))
        .groupBy("source", "need", "start", "end")
        .agg(F.sum("size").alias("words"), F.sum(F.when(F.col("mark") < F.col("threshold"), F.col("size")).otherwise(0)).alias("below"),
             F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("order"), "mark"))).alias("near")))
    share = (F.col("need") + F.col("below")) / F.col("words")

    def weigh(done, doc):
        owed = done["owed"] - doc["order"] * F.col("share")
        return F.when(owed * 2 > -doc["order"], F.struct((owed + doc["order"]).alias("owed"), F.array_append(done["marks"], doc["mark"]).alias("marks"))
                      ).otherwise(F.struct(owed.alias("owed"), done["marks"].alias("marks")))

    nothing = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("marks"))
    settled = near.withColumn("share", share).select("source", "start", "end", F.aggregate("near", nothing, weigh)["marks"].alias("chosen"))
    return (limits.alias("l").join(settled.alias("c"), F.col("l.source").eqNullSafe(F.col("c.source")), "left")
            .select("l.source", "l.source_size", "l.target", "l.times", F.coalesce("c.start", "l.threshold").alias("threshold"), "c.end", "c.chosen"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights=WEIGHTS, share: float = TOTAL_SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add to every document how often the mix takes it.

    Results: ``size`` (words), ``source_size``, ``target`` (words wanted from its
    source), ``copies`` and ``taken`` (size times copies).  Sources are weighted
    in code-point order, null last, the weights repeating.  Each source's taken
    words come near its target; only one with a few documents can miss it by much.

    Null and empty texts have size 0; very long texts are counted whole; rows that agree in id and text share one
    decision; a null source is a source; an empty table stays empty; input
    columns named like a result are replaced by it.  The choice depends on ids
    and texts alone, so reruns agree.
    """
    mark = F.xxhash64(column(doc_id), column(text)).bitwiseAND(F.lit((1 << BITS * LEVELS) - 1))
    kept = other_columns(docs, RESULTS)
    # Three narrow columns stand for the texts while thresholds are searched.
    sized = docs.select(column(source).alias("source"), mark.alias("mark"), word_count(column(text)).alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.approx_count_distinct("mark").alias("n_marks"))
    limits = settle_boundaries(sized, hash_thresholds(sized, source_targets(totals, weights, share, repeats)).checkpoint()).checkpoint()
    doc = docs.select(F.struct(*[column(c) for c in kept]).alias("doc"), column(source).alias("source"),
                      mark.alias("mark"), word_count(column(text)).alias("size"))
    copies = (F.col("t.times") + F.when(F.col("d.mark") < F.col("t.threshold"), 1)
              .when((F.col("d.mark") < F.col("t.end")) & F.array_contains("t.chosen", F.col("d.mark")), 1).otherwise(0)).cast("long")
    return (doc.alias("d").join(broadcast_if_small(limits).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select(*[F.col("d.doc").getField(c).alias(c) for c in kept], "d.size", "t.source_size", "t.target",
                    copies.alias("copies"), (copies * F.col("d.size")).alias("taken")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, without the untaken ones."""
    return (mixed.where(F.col("copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))))
