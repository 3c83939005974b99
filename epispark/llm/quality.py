"""Document quality by hashed n-gram likelihood ratios.

Words and word pairs are counted, by 64-bit hashes, over the whole corpus and
over its trusted documents.  An n-gram found often enough in trusted documents
counts by itself, all others together as one; so the model grows with the
corpus, and text that shares nothing with a document does not blur its n-grams.
A document's score is the mean log ratio of the two smoothed distributions over
its own n-grams, whatever its length.  One threshold, set on labelled documents
that do not vouch for themselves, decides every document; simple text statistics
reject the obvious cases before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.llm.rows import broadcast_if_small, column, other_columns
from epispark.llm.tokens import Block, windows, word_blocks
from epispark.session import ship_package

# An n-gram counts by itself from this many occurrences in trusted documents.
LEAST_TRUSTED = 20
# Counts up to this many bytes are given to every task; larger ones are joined to the documents' n-grams.
SHARED_BYTES = 64 << 20
PENDING_GRAMS = 1 << 21
LEAST_WORDS = 10
REPEAT_WORDS, REPEAT_PERCENT = 5, 20
# The threshold may reject at most this share of the trusted documents.
TRUSTED_LOSS = 0.002
# Losing a share of the trusted documents weighs this many times as much as keeping the same share of the others.
LOSS_WEIGHT = 20
SCORE_BINS, SCORE_RANGE = 4000, 10.0

RESULTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "base_failed": "boolean", "score": "double", "kept": "boolean"}

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_WHITE = b" \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class QualityModel:
    """Log ratios of trusted to raw frequency, and the least score that is kept.

    ``grams`` are sorted hashes, and ``ratios`` theirs and that of all other
    n-grams.  A large model leaves both empty and has a ``table`` of ``gram`` and
    ``ratio``; ``other`` is the last ratio in either case.
    """

    grams: np.ndarray
    ratios: np.ndarray
    other: float
    threshold: float
    table: DataFrame | None = None


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word and every pair of neighbouring words."""
    row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.word_offsets))
    if len(row) < 2:
        return row, block.hashes.view(np.int64)
    inside = row[1:] == row[:-1]
    return np.concatenate([row, row[1:][inside]]), np.concatenate([block.hashes, windows(block.hashes, 2)[inside]]).view(np.int64)


def _places(grams: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted hash among the sorted ones; the index after the last for all others."""
    at = np.searchsorted(grams, wanted)
    return np.where(np.append(grams, 0)[at] == wanted, at, len(grams)) if len(grams) else at


def _summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate(grams), return_inverse=True)
    return keys, np.bincount(where, np.concatenate(counts), len(keys)).astype(np.int64)


def gram_counts(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n`` over all texts of a one-column table, added up inside each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, pending = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for block in word_blocks(batch.column(0)):
                keys, n = np.unique(_grams(block)[1], return_counts=True)
                grams.append(keys)
                counts.append(n)
                pending += len(keys)
                if pending > PENDING_GRAMS:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(grams, counts)], ["gram", "n"])
                    grams, counts, pending = grams[:1], counts[:1], 0
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(grams, counts)], ["gram", "n"])

    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _counts_of(texts: DataFrame, grams: np.ndarray) -> np.ndarray:
    """How often each of these sorted hashes occurs in the texts, and all others together."""
    shared = texts.sparkSession.sparkContext.broadcast(grams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for block in word_blocks(batch.column(0)):
                totals += np.bincount(_places(shared.value, _grams(block)[1]), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["at", "n"])

    # A task gives a row for each n-gram that it met, so every core adds up its whole share first.
    shares = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    rows = shares.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    out = np.zeros(len(grams) + 1, np.int64)
    out[rows["at"]] = rows["n"]
    return out


def _scores(block: Block, grams: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    row, own = _grams(block)
    n = len(block.offsets) - 1
    return np.bincount(row, ratios[_places(grams, own)], n) / np.maximum(np.bincount(row, minlength=n), 1)


def _grams_by_row(texts: DataFrame) -> DataFrame:
    """``row``, ``gram`` and ``n`` for a table of ``row`` and text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                row, gram = _grams(block)
                order = np.lexsort((gram, row))
                row, gram = row[order], gram[order]
                first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (gram[1:] != gram[:-1]))[:len(row)])
                ids = batch.column(0).to_numpy()[block.rows]
                yield pa.RecordBatch.from_arrays([pa.array(ids[row[first]]), pa.array(gram[first]), pa.array(np.diff(first, append=len(row)))],
                                                 ["row", "gram", "n"])

    return texts.mapInArrow(count, "row long, gram long, n long")


def _joined_scores(texts: DataFrame, ratio: DataFrame, other: float) -> DataFrame:
    """``row`` and ``score`` for a table of ``row`` and text, the ratios joined by n-gram; texts without words have none."""
    return (_grams_by_row(texts).join(ratio, "gram", "left").groupBy("row")
            .agg((F.sum(F.col("n") * F.coalesce("ratio", F.lit(other))) / F.sum("n")).alias("score")))


def _log_ratio(trusted, raw, size: int, totals: tuple[int, int], log):
    """Of the smoothed frequencies of n-grams that are one of ``size`` kinds."""
    return log((trusted + 1) / (totals[0] + size)) - log((raw + 1) / (totals[1] + size))


def _threshold(placed: DataFrame) -> float:
    """The score at which rejecting catches most for the least loss, from ``score`` and ``good`` of labelled documents."""
    at = F.greatest(F.least(F.floor((F.col("score") / SCORE_RANGE + 1) * SCORE_BINS / 2), F.lit(SCORE_BINS - 1)), F.lit(0))
    rows = placed.groupBy(at.cast("int").alias("bin"), "good").count().toPandas()
    counts = np.zeros((2, SCORE_BINS))
    counts[rows["good"].astype(int), rows["bin"]] = rows["count"]
    below = np.concatenate([[[0], [0]], counts.cumsum(axis=1)], axis=1)
    lost, caught = below[1] / max(below[1][-1], 1), below[0] / max(below[0][-1], 1)
    gain = np.where(lost <= TRUSTED_LOSS, caught - LOSS_WEIGHT * lost, -1)
    # Between the labelled scores on either side, so that small shifts change no verdict.
    first = int(gain.argmax())
    equal = np.append(gain[first:] == gain[first], False)
    return ((first + int(equal.argmin() - 1) / 2) / SCORE_BINS * 2 - 1) * SCORE_RANGE


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                quality: str = "quality") -> QualityModel:
    """Learn the ratios from all documents and the threshold from the labelled ones.

    Documents labelled 1 are the trusted target.  The threshold is where
    rejecting catches most of those labelled 0 for the fewest labelled 1, losing
    no more than ``TRUSTED_LOSS`` of the latter; for it, a trusted document's own
    n-grams are taken out of the trusted counts first.  Without any label 1
    every score is 0 and every document is kept.
    """
    ship_package(docs.sparkSession)
    known = (labels.where(column(doc_id).isNotNull() & column(quality).isNotNull())
             .groupBy(column(doc_id).alias("id")).agg(F.min(column(quality)).alias("label")))
    # All steps but the count over the corpus read only the labelled documents.
    labelled = (docs.select(column(doc_id).alias("id"), column(text).alias("text")).join(broadcast_if_small(known), "id")
                .select(F.monotonically_increasing_id().alias("row"), "text", (F.col("label") == 1).alias("good")))
    trusted_total = gram_total(labelled.where("good").select("text"))
    if not trusted_total:
        return QualityModel(np.zeros(0, np.int64), np.zeros(1), 0.0, -np.inf)
    # Most n-grams are rare and need not be stored.
    own = gram_counts(labelled.where("good").select("text")).where(F.col("n") >= LEAST_TRUSTED).checkpoint()
    size = own.count()
    texts = docs.select(column(text))
    if 16 * size <= SHARED_BYTES:
        table = own.toArrow().to_pandas().sort_values("gram")
        grams, trusted = table["gram"].to_numpy(), table["n"].to_numpy()
        raw = _counts_of(texts, grams)
        totals = (trusted_total, int(raw.sum()))
        trusted = np.append(trusted, trusted_total - trusted.sum())
        ratios = _log_ratio(trusted, raw, size + 1, totals, np.log)
        shared = docs.sparkSession.sparkContext.broadcast((grams, trusted, raw, ratios))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            grams, trusted, raw, ratios = shared.value
            for batch in batches:
                good = batch.column(1).to_numpy(zero_copy_only=False)
                for block in word_blocks(batch.column(0)):
                    row, gram = _grams(block)
                    at = _places(grams, gram)
                    # Without a trusted document's own occurrences, some n-grams are no longer known.
                    pair, where, n = np.unique(row * (len(grams) + 1) + at, return_inverse=True, return_counts=True)
                    place = pair % (len(grams) + 1)
                    left = trusted[place] - n
                    value = np.where(left >= LEAST_TRUSTED, _log_ratio(np.maximum(left, 0), raw[place], len(raw), totals, np.log), ratios[-1])
                    value = np.where((place < len(grams)) & good[block.rows][pair // (len(grams) + 1)], value, ratios[place])
                    count = len(block.offsets) - 1
                    scores = np.bincount(row, value[where], count) / np.maximum(np.bincount(row, minlength=count), 1)
                    yield pa.RecordBatch.from_arrays([pa.array(scores), pa.array(good[block.rows])], ["score", "good"])

        placed = labelled.select("text", "good").mapInArrow(score, "score double, good boolean")
        return QualityModel(grams, ratios, float(ratios[-1]), _threshold(placed))

    # The same with tables: counts of every n-gram, joined where they are needed.
    labelled = labelled.checkpoint()
    counts = own.withColumnRenamed("n", "trusted").join(gram_counts(texts).withColumnRenamed("n", "raw"), "gram").checkpoint()
    sums = counts.agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")).first()
    totals = (trusted_total, gram_total(texts))
    ratio = lambda trusted: _log_ratio(trusted, F.col("raw"), size + 1, totals, F.log)
    other = float(_log_ratio(totals[0] - sums["trusted"], totals[1] - sums["raw"], size + 1, totals, np.log))
    left = F.col("trusted") - F.col("n")
    value = (F.when(F.col("trusted").isNull(), other).when(~F.col("good"), ratio(F.col("trusted")))
             .when(left >= LEAST_TRUSTED, ratio(left)).otherwise(other))
    placed = (_grams_by_row(labelled.select("row", "text")).join(counts, "gram", "left").join(labelled.select("row", "good"), "row")
              .groupBy("row", "good").agg((F.sum(F.col("n") * value) / F.sum("n")).alias("score")))
    empty = labelled.join(placed, "row", "left_anti").select("row", "good", F.lit(0.0).alias("score"))
    table = counts.select("gram", ratio(F.col("trusted")).alias("ratio")).checkpoint()
    return QualityModel(np.zeros(0, np.int64), np.zeros(0), other, _threshold(placed.unionByName(empty)), table)


def gram_total(texts: DataFrame) -> int:
    """Number of words and word pairs of a one-column table of texts."""
    return int(_counts_of(texts, np.zeros(0, np.int64)).sum())


def _statistics(block: Block) -> list[np.ndarray]:
    n = len(block.offsets) - 1
    inside = np.zeros(len(block.data) + 1, np.int32)
    inside[block.starts] += 1
    np.subtract.at(inside, block.ends, 1)
    in_word = np.cumsum(inside[:-1]) > 0
    repeated, same_lines = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(n):
        words = block.words_of(i)
        if len(words) > REPEAT_WORDS:
            _, where, counts = np.unique(windows(words, REPEAT_WORDS), return_inverse=True, return_counts=True)
            again = np.flatnonzero(counts[where] > 1)
            if len(again):
                steps = np.diff(again, append=again[-1] + REPEAT_WORDS)
                repeated[i] = np.minimum(steps, REPEAT_WORDS).sum()
        lines = [x for x in block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().split(b"\n") if x.strip(_WHITE)]
        same_lines[i] = len(lines) - len(set(lines))
    return [np.diff(block.word_offsets), block.totals(in_word & _STARTS_CHARACTER[block.data]),
            block.totals(_SYMBOL[block.data]), same_lines, repeated]


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add text statistics, the likelihood-ratio score and the verdict to every document.

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    5-word windows found twice or more), ``base_failed`` (fewer than 10 words,
    or over 20 % repeated), ``score`` and ``kept`` (not failed, and the score
    reaches the threshold).  Null and empty texts have no words and fail.  Rows
    stay as they are; input columns named like a result are replaced by it.
    """
    ship_package(docs.sparkSession)
    if model.table is not None:
        return _judged_by_join(docs, model, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = other_columns(docs, list(RESULTS))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule = shared.value
        for batch in batches:
            for block in word_blocks(batch.column(len(kept))):
                n_words, chars, symbols, lines, repeated = _statistics(block)
                failed = (n_words < LEAST_WORDS) | (100 * repeated > REPEAT_PERCENT * n_words)
                scores = _scores(block, rule.grams, rule.ratios)
                results = [n_words, chars, symbols, lines, repeated, failed, scores, ~failed & (scores >= rule.threshold)]
                part = batch.slice(block.rows.start, len(scores))
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + [pa.array(x) for x in results],
                                                 names=part.schema.names[:-1] + list(RESULTS))

    rows = docs.select(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)], column(text).alias("body"))
    schema = rows.drop("body").schema
    for name, kind in RESULTS.items():
        schema = schema.add(f"r_{name}", kind)
    # Arrow columns are taken by name, and the results keep theirs apart from the input's.
    return rows.mapInArrow(_renamed(judge, schema.names), schema).toDF(*kept, *RESULTS)


def _judged_by_join(docs: DataFrame, model: QualityModel, text: str) -> DataFrame:
    """``judge_quality`` with a model that is too large to give to every task."""
    kept = other_columns(docs, list(RESULTS))
    # Stored once, so that rows keep their numbers in both readings.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)]).alias("input"),
                       column(text).alias("body")).checkpoint()
    statistics = judge_quality(rows, QualityModel(np.zeros(0, np.int64), np.zeros(1), 0.0, -np.inf), "body").drop("score", "kept")
    judged = (statistics.join(_joined_scores(rows.select("row", "body"), model.table, model.other), "row", "left")
              .withColumn("score", F.coalesce("score", F.lit(0.0))).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold)))
    return judged.select(*[F.col(f"input.c{i}").alias(c) for i, c in enumerate(kept)], *RESULTS)


def _renamed(function, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in function(batches):
            yield batch.rename_columns(names)
    return run
