"""Toxicity scores from a small convolutional text classifier.

Words and their first few letters are hashed into a table of embeddings, which
add up, so that inflected forms share what their stem says.  Filters over one, two and three
consecutive words are pooled by their maximum over the whole text, and a
logistic layer turns the pooled values into a score.  The network is trained in
numpy on a bounded sample of labelled documents.  The text's own function words
tell its language, and each language has its own decision threshold, which the
score is shifted by; all labelled documents outside the sample set it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.llm.rows import broadcast_if_small, column, other_columns
from epispark.llm.tokens import Block, word_blocks
from epispark.session import ship_package

# About this many documents of each label train the network, and no more than this share of them.
TRAINING_DOCS, TRAINING_SHARE = 1500, 2 / 3
BUCKETS, DIMENSIONS = 1 << 15, 8
WIDTHS, FILTERS = (1, 2, 3), 8
# Beginnings of words, in bytes, that have embeddings of their own.
BEGINNINGS = (4, 5, 6)
EPOCHS, BATCH, RATE = 6, 32, 0.02
# Words in fewer training documents than this say nothing; their embeddings stay zero.
LEAST_DOCUMENTS = 5
# A language has its own threshold from this many calibration documents of each label on.
CALIBRATION_DOCS = 15
# A share of clean documents marked weighs this many times as much as the same share of toxic ones missed.
ALARM_WEIGHT = 3
# Log odds are counted in bins over -ODDS_RANGE to ODDS_RANGE.
ODDS_BINS, ODDS_RANGE = 8000, 40.0

# Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the and of to is that with for was are this from",
    "de": "der die das und ist nicht ein eine mit von den zu",
    "fr": "le la les et est une dans pour que qui avec du",
    "es": "el los las y es una en por con del se lo",
}
UNKNOWN = len(FUNCTION_WORDS)


def _word_hashes(words: str) -> np.ndarray:
    return next(word_blocks(pa.array([words]), lower=True)).hashes


@dataclass
class ToxicityModel:
    """Embeddings, filters by width and offset, output weights, and a threshold in log odds per language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    thresholds: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """What each word adds to a filter at each offset, so that scoring only looks up and adds."""
        return [[self.embeddings @ part for part in weights] for weights in self.filters]

    def scoring_tables(self) -> list[np.ndarray]:
        """The same with the offsets of each width side by side."""
        return [np.concatenate(parts, axis=1).astype(np.float32) for parts in self.tables()]


def _buckets(block: Block) -> np.ndarray:
    """For every word of a block, the buckets of the word and its beginnings."""
    hashes = np.column_stack([block.hashes, *[block.beginnings(size) for size in BEGINNINGS]])
    return (hashes >> np.uint64(40)).astype(np.int32) % BUCKETS


def _pooled(words: np.ndarray, tables: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest value over the text, at least 0, and where it is (-1 for none)."""
    values, places = [], []
    for width, parts in zip(WIDTHS, tables):
        n = len(words) - width + 1
        if n < 1:
            values.append(np.zeros(FILTERS))
            places.append(np.full(FILTERS, -1))
            continue
        total = np.zeros((n, FILTERS))
        for j, part in enumerate(parts):
            for k in range(words.shape[1]):
                total += part[words[j:j + n, k]]
        at = total.argmax(axis=0)
        top = total[at, np.arange(FILTERS)]
        values.append(np.maximum(top, 0))
        places.append(np.where(top > 0, at, -1))
    return np.concatenate(values), np.concatenate(places)


def _odds(model: ToxicityModel, tables: list[np.ndarray], words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log odds of consecutive texts, before thresholds; ``tables`` hold a width's offsets side by side."""
    filled = np.flatnonzero(np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    pooled = np.zeros((len(offsets) - 1, len(WIDTHS) * FILTERS), np.float32)
    for i, (width, table) in enumerate(zip(WIDTHS, tables)):
        added = table[words[:, 0]]
        for k in range(1, words.shape[1]):
            added += table[words[:, k]]
        total = added[:, :FILTERS].copy()
        for j in range(1, width):
            total[:-j] += added[j:, j * FILTERS:(j + 1) * FILTERS]
        # Windows that reach past their text count as one in which no filter fires.
        total[np.arange(len(total)) + width > ends] = 0
        if len(filled):
            pooled[filled, i * FILTERS:(i + 1) * FILTERS] = np.maximum(np.maximum.reduceat(total, offsets[filled]), 0)
    return pooled @ model.output[:-1] + model.output[-1]


def _languages(block: Block, marks: list[np.ndarray]) -> np.ndarray:
    """For every text, the language whose function words it has most of."""
    sums = [np.append(0, np.cumsum(np.isin(block.hashes, words)))[block.word_offsets] for words in marks]
    counts = np.diff(np.stack(sums), axis=1)
    return np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), UNKNOWN)


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the network to the word buckets of labelled texts with Adam; the same input gives the same model."""
    rng = np.random.default_rng(seed)
    pooled_size = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), *[rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS],
              np.concatenate([rng.normal(0, 0.3, pooled_size), [0.0]])]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    words = texts
    spread = np.bincount(np.concatenate([np.unique(w) for w in words] or [np.zeros(0, np.int64)]), minlength=BUCKETS)
    common = (spread >= LEAST_DOCUMENTS)[:, None]
    params[0] *= common
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    step = 0
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(words)), max(1, len(words) // BATCH)):
            model = ToxicityModel(params[0], params[1:-1], params[-1], np.zeros(UNKNOWN + 1))
            tables = model.tables()
            grads = [np.zeros_like(p) for p in params]
            for i in batch:
                pooled, places = _pooled(words[i], tables)
                error = (1 / (1 + np.exp(-(pooled @ params[-1][:-1] + params[-1][-1]))) - labels[i]) * balance[i] / len(batch)
                grads[-1] += error * np.append(pooled, 1)
                for k in np.flatnonzero(places >= 0):
                    group, f = divmod(k, FILTERS)
                    g = error * params[-1][k]
                    for j in range(WIDTHS[group]):
                        word = words[i][places[k] + j]
                        np.add.at(grads[0], word, g * params[1 + group][j, :, f])
                        grads[1 + group][j, :, f] += g * params[0][word].sum(axis=0)
            grads[0] *= common
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(params[0], params[1:-1], params[-1], np.zeros(UNKNOWN + 1))


def _best_threshold(counts: np.ndarray) -> float:
    """The middle of the gap that separates the labels with the fewest errors; ``counts`` are by label and bin."""
    below = np.concatenate([[[0], [0]], counts.cumsum(axis=1)], axis=1)
    clean, missed = below / np.maximum(below[:, -1:], 1)
    cut = int(np.argmin(missed + ALARM_WEIGHT * (1 - clean)))
    filled = np.flatnonzero(counts.sum(axis=0))
    lower, upper = filled[filled < cut], filled[filled >= cut]
    # Beyond all documents, one unit of log odds is the gap.
    unit = ODDS_BINS / ODDS_RANGE / 2
    first = lower[-1] + 1 if len(lower) else upper[0] - unit
    last = upper[0] if len(upper) else first + unit
    return float((first + last) / ODDS_BINS - 1) * ODDS_RANGE


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic") -> ToxicityModel:
    """Train on about ``TRAINING_DOCS`` documents of each label, chosen by a hash of their ids.

    All other labelled documents set the thresholds.  Languages with fewer than
    ``CALIBRATION_DOCS`` of either label among them share one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = (labels.where(column(doc_id).isNotNull() & column(toxic).isNotNull())
             .groupBy(column(doc_id).alias("id")).agg(F.max(column(toxic)).alias("label"))
             .where("label = 0 or label = 1").withColumn("label", F.col("label").cast("int")))
    known = broadcast_if_small(known)
    sizes = {r.label: r["count"] for r in docs.select(column(doc_id).alias("id")).join(known, "id").groupBy("label").count().collect()}
    # Labels too rare to be divided train the network and set the thresholds.
    shares = [min(TRAINING_SHARE, TRAINING_DOCS / n) if n >= 2 * CALIBRATION_DOCS else 1 for n in (sizes.get(0, 0), sizes.get(1, 0))]
    place = F.xxhash64("id")
    labelled = (docs.select(column(doc_id).alias("id"), column(text).alias("text")).join(known, "id")
                .where("text is not null")
                .select("text", "label", place.alias("place"),
                        (F.pmod(place, F.lit(1 << 30)) < F.when(F.col("label") == 1, int(shares[1] * (1 << 30)))
                         .otherwise(int(shares[0] * (1 << 30)))).alias("trains")))
    marks = [_word_hashes(w) for w in FUNCTION_WORDS.values()]

    # Only hashes of words come to the driver.
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(0), lower=True):
                n = len(block.offsets) - 1
                buckets = np.split(_buckets(block), block.word_offsets[1:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b.ravel() for b in buckets], pa.list_(pa.int32())),
                     *[batch.column(i).slice(block.rows.start, n) for i in (1, 2)]], ["words", "label", "place"])

    # The limit only matters where many rows repeat one id.
    rows = (labelled.where("trains").limit(4 * TRAINING_DOCS).select("text", "label", "place")
            .mapInArrow(hashed, "words array<int>, label int, place long").toArrow().sort_by("place"))
    texts = [x.values.to_numpy().reshape(-1, 1 + len(BEGINNINGS)) for x in rows.column("words")]
    y = rows.column("label").to_numpy().astype(float)
    if not 0 < y.sum() < len(y):
        model = train([], np.zeros(0))
        model.output[:] = 0
        model.thresholds[:] = 1 if not y.sum() else -1
        return model
    model = train(texts, y)
    shared = spark.sparkContext.broadcast(model)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value.scoring_tables()
        for batch in batches:
            for block in word_blocks(batch.column(0), lower=True):
                odds = _odds(shared.value, tables, _buckets(block), block.word_offsets)
                bins = np.clip((odds / ODDS_RANGE + 1) * ODDS_BINS / 2, 0, ODDS_BINS - 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_languages(block, marks).astype(np.int32)), pa.array(bins),
                     *[batch.column(i).slice(block.rows.start, len(bins)) for i in (1, 2)]], ["language", "bin", "label", "trains"])

    placed = (labelled.select("text", "label", "trains").mapInArrow(binned, "language int, bin int, label int, trains boolean")
              .groupBy("language", "bin", "label", "trains").count().toPandas())
    counts = np.zeros((2, UNKNOWN + 1, 2, ODDS_BINS), np.int64)
    counts[placed["trains"].astype(int), placed["language"], placed["label"], placed["bin"]] = placed["count"]
    unseen, total = counts[0], counts[0].sum(axis=0)
    model.thresholds[:] = _best_threshold(total if total.any(axis=1).all() else counts.sum(axis=(0, 1)))
    for k in range(UNKNOWN):
        if unseen[k].sum(axis=1).min() >= CALIBRATION_DOCS:
            model.thresholds[k] = _best_threshold(unseen[k])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, above 0.5 on the toxic side of its language's threshold) and ``predicted`` (1 or 0).

    Whole texts are scored, and only they.  Null and empty texts are scored as a
    text in which no filter fires.  Rows stay as they are; input columns named
    like a result are replaced by it.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = other_columns(docs, ["score", "predicted"])
    rows = docs.select(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)], column(text).alias("body"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        tables, marks = own.scoring_tables(), [_word_hashes(w) for w in FUNCTION_WORDS.values()]
        for batch in batches:
            for block in word_blocks(batch.column(len(kept)), lower=True):
                n = len(block.offsets) - 1
                odds = _odds(own, tables, _buckets(block), block.word_offsets) - own.thresholds[_languages(block, marks)]
                scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                part = batch.slice(block.rows.start, n)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                                 [*part.schema.names[:-1], "score", "predicted"])

    schema = rows.drop("body").schema.add("score", "double").add("predicted", "integer")
    return rows.mapInArrow(score, schema).toDF(*kept, "score", "predicted")
