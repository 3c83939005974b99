"""Exact n-gram Jaccard join: every pair of documents whose word shingles overlap enough is linked.

A document's set holds its distinct shingles of ``WIDTH`` words.  Equal sets are
one entry.  Two sets that overlap enough share a shingle among the first
quarter of each, in any fixed order; putting common shingles last keeps the
groups that meet on one shingle small.  Groups are cut into size bands, since
linked sets differ little in size.  A bitmap of shingle parities per set bounds
the overlap from above by counting bits, and pairs that pass are decided by
intersecting the two shingle arrays.

Neighbours in a group are compared first.  What they link is one component, so
afterwards only pairs from different components are left to compare, and large
groups of copies cost no more than their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epispark.llm.components import component_roots
from epispark.llm.rows import broadcast_if_small, column
from epispark.llm.tokens import contains, mixed, windows, word_blocks
from epispark.session import ship_package

WIDTH = 5
PERCENT = 75
# A bitmap has about as many bits as its set has shingles, in a power of two of at least this.
LEAST_BITS = 512
# A brief one of this many bits goes along where a set meets others on many shingles.
BRIEF_BITS = 512
# The most common shingles go last in the order; how many are known changes speed, never the result.
COMMON_SHINGLES = 1 << 18
GATHERED_SHINGLES = 1 << 20
# Sets that meet on a shingle are first compared with this many before them in order of size.
NEIGHBOURS = 4


def _shingles(block, i: int) -> np.ndarray:
    return np.unique(windows(block.words_of(i), WIDTH))


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def common_shingles(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The shingles found in most documents, sorted, and how often each recurs among texts read together."""
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        distinct = {s.tobytes(): s for s in sets}
        values, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
        often = counts >= 3
        return pa.RecordBatch.from_arrays([pa.array(_signed(values[often])), pa.array(counts[often])], ["shingle", "n"])

    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for block in word_blocks(batch.column(0), lower=True):
                for i in range(len(block.offsets) - 1):
                    sets.append(_shingles(block, i))
                    held += len(sets[-1])
                if held >= GATHERED_SHINGLES:
                    yield counted(sets)
                    sets, held = [], 0
        if sets:
            yield counted(sets)

    found = (docs.select(column(text)).mapInArrow(recurring, "shingle long, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas())
    values = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], found["n"].to_numpy(np.int64)[order]


def _full_bits(shingles: np.ndarray) -> int:
    return max(LEAST_BITS, 1 << (max(len(shingles), 1) - 1).bit_length())


def _bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the shingles that fall on each of the bits."""
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_profiles(docs: DataFrame, doc_id: str, text: str, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: number of shingles, id of the set, its bitmap, and the part of the set it is found by."""
    known = docs.sparkSession.sparkContext.broadcast(common)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counts = known.value
        for batch in batches:
            for block in word_blocks(batch.column(2), lower=True):
                sizes, ids, bitmaps, briefs, heads = [], [], [], [], []
                for i in range(block.rows.stop - block.rows.start):
                    s = _shingles(block, i)
                    n = len(s)
                    is_common = contains(last, s)
                    first = n - (PERCENT * n + 99) // 100 + 1 if n else 0
                    sizes.append(n)
                    ids.append(int(_signed(mixed(s + np.uint64(n)).sum(keepdims=True))[0]) if n else None)
                    bitmaps.append(_bitmap(s, _full_bits(s)))
                    briefs.append(_bitmap(s, BRIEF_BITS))
                    frequent = s[is_common]
                    frequent = frequent[np.argsort(counts[np.searchsorted(last, frequent)], kind="stable")]
                    heads.append(_signed(np.concatenate([s[~is_common], frequent])[:first]))
                part = batch.slice(block.rows.start, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int32()), pa.array(ids, pa.int64()),
                     pa.array(bitmaps, pa.list_(pa.int64())), pa.array(briefs, pa.list_(pa.int64())),
                     pa.array(heads, pa.list_(pa.int64()))],
                    ["doc_id", "mark", "n_shingles", "set_id", "bitmap", "brief", "head"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(column(doc_id).alias("doc_id"), F.xxhash64(column(text)).alias("mark"), column(text))
            .mapInArrow(profile, f"doc_id {kind}, mark long, n_shingles int, set_id long, "
                                 "bitmap array<long>, brief array<long>, head array<long>"))


def _sizes_fit(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _may_link(a: str, b: str, bitmap: str = "bitmap") -> Column:
    """Sizes fit, and the bits in which the bitmaps differ leave room for enough overlap.

    The sets differ in at least as many shingles as their bitmaps in bits, so
    twice the overlap is at most the sizes less those bits.  Sizes that fit
    differ by less than two, so their bitmaps differ in length by two at most.
    """
    x, y = F.col(f"{a}.{bitmap}"), F.col(f"{b}.{bitmap}")
    width = F.least(F.size(x), F.size(y))
    # The halves of a longer bitmap add up to the bitmap of half its length.
    folded = lambda bits: F.when(F.size(bits) == width, bits).otherwise(
        F.zip_with(F.slice(bits, F.lit(1), width), F.slice(bits, width + 1, width), lambda p, q: p.bitwiseXOR(q)))
    differing = F.aggregate(F.zip_with(folded(x), folded(y), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                            F.lit(0), lambda total, bits: total + bits)
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    # overlap / union >= p/100 is overlap * (100 + p) >= p * sizes.
    return _sizes_fit(F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")) & (
        (sizes - differing) * (100 + PERCENT) >= 2 * PERCENT * sizes)


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Of the pairs of set ids (node, root), those whose shingle arrays overlap enough."""
    bounds = sets.select("set_id", "n_shingles", "bitmap")
    pairs = (pairs.join(bounds.alias("a"), F.col("node") == F.col("a.set_id"))
             .join(bounds.alias("b"), F.col("root") == F.col("b.set_id"))
             .where(_may_link("a", "b")).select("node", "root").checkpoint())
    wanted = (pairs.select(F.explode(F.array("node", "root")).alias("set_id")).distinct()
              .join(sets.select("set_id", "first"), "set_id")
              .select("set_id", F.col("first.doc_id").alias("first_id"), F.col("first.mark").alias("first_mark")))
    texts = (docs.select(column(doc_id).alias("doc_id"), F.xxhash64(column(text)).alias("mark"), column(text).alias("text"))
             .join(broadcast_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("mark") == F.col("first_mark")))
             .select("set_id", "text"))

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), lower=True):
                found = [_signed(_shingles(block, i)) for i in range(block.rows.stop - block.rows.start)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, len(found)), pa.array(found, pa.list_(pa.int64()))],
                    ["set_id", "shingles"])

    found = texts.mapInArrow(arrays, "set_id long, shingles array<long>").dropDuplicates(["set_id"])
    return (pairs.join(found.toDF("node", "a"), "node").join(found.toDF("root", "b"), "root")
            .withColumn("shared", F.size(F.array_intersect("a", "b")))
            .where(100 * F.col("shared") >= PERCENT * (F.size("a") + F.size("b") - F.col("shared")))
            .select("node", "root"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``mark`` (a hash of the text), ``n_shingles``, ``component_id`` and ``root``.

    Words are runs of characters other than ASCII white space, A-Z as a-z.  Two
    documents link when their shared shingles are at least ``PERCENT`` of all
    their shingles; ``component_id`` is the smallest id reachable over links.
    ``root`` differs between components even where ids are missing or repeated.  A
    text of fewer words than a shingle is one shingle.  Null, empty and blank
    texts have no shingles and link with nothing.  Repeated rows stay, other
    columns are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    profiles = shingle_profiles(docs, doc_id, text, common_shingles(docs, text)).checkpoint()
    sets = (profiles.where("set_id is not null").groupBy("set_id")
            .agg(F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap"),
                 F.first("brief").alias("brief"),
                 F.first("head").alias("head"), F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")).alias("first")))
    narrow = sets.drop("head")

    # Sets that meet on a shingle; each is compared with the two before it in order of size.
    by_size = W.partitionBy("shingle").orderBy("n_shingles", "set_id")
    met = (sets.select("set_id", "n_shingles", F.posexplode("head").alias("at", "shingle"))
           .withColumn("alone", F.lag("set_id").over(by_size).isNull() & F.lead("set_id").over(by_size).isNull())
           .where(~F.col("alone")).drop("alone").checkpoint())
    me = F.struct("set_id", "n_shingles")
    neighbours = (met.withColumn("near", F.array(*[F.lag(me, i).over(by_size) for i in range(1, NEIGHBOURS + 1)]))
                  .select("set_id", "n_shingles", F.explode("near").alias("other"))
                  .where(F.col("other").isNotNull() & _sizes_fit(F.col("n_shingles"), F.col("other.n_shingles")))
                  .select(F.col("set_id").alias("node"), F.col("other.set_id").alias("root")).distinct())
    roots = component_roots(_linked(neighbours, narrow, docs, doc_id, text))

    # Pairs of different components that meet on a shingle, within their size band or the next.
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100 / PERCENT)) + 1e-9)
    larger = met.groupBy("shingle").count().where(f"count > {NEIGHBOURS + 1}").select("shingle")
    members = (met.select("shingle", "set_id", "at").join(larger, "shingle")
               .join(narrow.select("set_id", "n_shingles", "brief"), "set_id").join(roots.toDF("set_id", "root"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")).withColumn("band", band))
    mixed_groups = (members.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                    .where("low <> high").select("shingle"))
    members = members.join(mixed_groups, "shingle").checkpoint()
    visiting = members.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    in_order = F.struct("a.n_shingles", "a.set_id") < F.struct("b.n_shingles", "b.set_id")
    # On the first shingle that two sets share, what is left of either is all they can share.
    left = F.least(F.col("a.n_shingles") - F.col("a.at"), F.col("b.n_shingles") - F.col("b.at"))
    room = left * (100 + PERCENT) >= PERCENT * (F.col("a.n_shingles") + F.col("b.n_shingles"))
    rest = (visiting.alias("a").join(members.alias("b"), (F.col("a.shingle") == F.col("b.shingle"))
                                     & (F.col("a.band") == F.col("b.band")) & (F.col("a.root") != F.col("b.root"))
                                     & in_order & room & _may_link("a", "b", "brief"))
            .select(F.col("a.set_id").alias("node"), F.col("b.set_id").alias("root")).distinct())
    roots = component_roots(roots.union(_linked(rest, narrow, docs, doc_id, text)))

    firsts = (narrow.select("set_id", "first.doc_id").join(roots.toDF("set_id", "root"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    least = firsts.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_set = firsts.join(least, "root").select("set_id", "root", "component_id")
    return (profiles.select("doc_id", "mark", "n_shingles", "set_id").join(of_set, "set_id", "left")
            .select("doc_id", "mark", F.col("n_shingles").cast("long").alias("n_shingles"),
                    F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "root"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Documents without shingles link with nothing and all stay.  Of repeated rows
    of one id and text, one stays.
    """
    groups = near_duplicate_groups(docs, doc_id, text)
    chosen = (groups.where("n_shingles > 0").groupBy("root")
              .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")).alias("kept"))
              .select("kept.doc_id", "kept.mark"))
    empty = groups.where("n_shingles = 0").select("doc_id", "mark").distinct()
    kept = chosen.union(empty)
    marked = docs.select("*", F.xxhash64(column(text)).alias("__mark"))
    same = F.col(f"d.`{doc_id}`").eqNullSafe(F.col("k.doc_id")) & (F.col("d.__mark") == F.col("k.mark"))
    return (marked.alias("d").join(kept.alias("k"), same, "left_semi")
            .dropDuplicates([doc_id, "__mark"]).drop("__mark"))
