"""Nearest neighbours of many query vectors at once, by balanced posting lists.

A bounded sample is halved again and again at the median between two centres,
which gives lists of equal size.  Their centroids and a graph that links each to
its nearest ones are small enough for every task.  A vector is filed under the
closest centroid that the graph search finds, and under others almost as close,
so that neighbours on both sides of a border share a list.  A query visits the
lists whose centroids are at most ``ratio`` times as far as its closest one; the
ratio is set on the sample and on some of the queries, which may be unlike the
other vectors, so that the wanted share of true neighbours lies in them.
There is no limit on the number of lists: data without any clusters need more of
them.  Where queries and lists meet, distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.llm.rows import broadcast_if_small, column
from epispark.session import ship_package

# Bytes of vectors in the sample that lists and ratio are fitted on, as 32-bit numbers.
SAMPLE_BYTES = 16 << 20
LIST_SIZE = 200
# Sampled vectors behind each list, at least.
SAMPLES_PER_LIST = 16
LINKS, ENTRIES = 16, 32
# At least one centroid in this many is an entry of the graph search: links do not lead from one far cluster to another.
ENTRY_STEP = 4
# Lists up to this much farther than the closest one hold a copy of the vector, at most COPIES in all.
BORDER, COPIES = 1.03, 3
# Share of the true neighbours that the visited lists must hold, on the sample.
REACH, TRIALS = 0.97, 500
# The graph is followed this much farther than asked, as the way to a list may lead around.
SEARCH_SLACK = 1.15
BATCH = 512
# Lists are dealt to shards, each of which gives a query's nearest once, whatever number of its lists the query visits.
SHARDS = 16
# Most queries, and most bytes of vectors, that meet in one task's group.
QUERY_TILE, TILE_BYTES = 1024, 16 << 20


@dataclass(frozen=True)
class ListIndex:
    """Centroids, the graph over them, and how much farther than the closest one a query looks."""

    centroids: np.ndarray
    links: np.ndarray
    ratio: float


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All pairs, with the rounding errors of the expanded square."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def balanced_centroids(vectors: np.ndarray, lists: int, seed: int = 7) -> np.ndarray:
    """Centroids of a power of two of equally large parts, at most ``lists``."""
    rng = np.random.default_rng(seed)
    parts = [vectors]
    while 2 * len(parts) <= lists:
        halves = []
        for part in parts:
            centres = part[rng.choice(len(part), 2, replace=False)]
            for _ in range(6):
                order = np.argsort(part @ (centres[1] - centres[0]), kind="stable")
                sides = part[order[:len(order) // 2]], part[order[len(order) // 2:]]
                centres = np.stack([s.mean(axis=0) for s in sides])
            halves += sides
        parts = halves
    return np.stack([p.mean(axis=0) for p in parts])


def centroid_graph(centroids: np.ndarray, seed: int = 7) -> np.ndarray:
    """For every centroid its nearest others, and the next one on a random ring, so that all can be reached."""
    n = len(centroids)
    nearest = min(LINKS, n)
    ring = np.random.default_rng(seed).permutation(n)
    after = np.zeros(n, np.int64)
    after[ring] = np.roll(ring, -1)
    near = np.concatenate([np.argpartition(squared_distances(centroids[i:i + BATCH], centroids), nearest - 1, axis=1)[:, :nearest]
                           for i in range(0, n, BATCH)])
    return np.column_stack([near, after])


def close_lists(index: ListIndex, vectors: np.ndarray, ratio: float) -> np.ndarray:
    """Distances to the centroids that the graph search reaches, infinite where a list is not within ``ratio`` of the closest.

    The search starts at a few centroids and follows the links of every one
    about as close as asked, measured by the closest so far, until none is left.
    """
    known = np.full((len(vectors), len(index.centroids)), np.inf)
    followed = np.zeros(known.shape, bool)
    entries = np.unique(np.linspace(0, len(index.centroids) - 1, max(ENTRIES, len(index.centroids) // ENTRY_STEP)).astype(int))
    known[:, entries] = np.sqrt(squared_distances(vectors, index.centroids[entries]))
    while True:
        bound = known.min(axis=1, keepdims=True) * ratio * SEARCH_SLACK
        row, node = np.nonzero((known <= bound) & ~followed)
        if not len(row):
            return np.where(known <= known.min(axis=1, keepdims=True) * ratio, known, np.inf)
        followed[row, node] = True
        fresh = np.zeros(known.shape, bool)
        fresh[np.repeat(row, index.links.shape[1]), index.links[node].ravel()] = True
        row, node = np.nonzero(fresh & np.isinf(known))
        for i in range(0, len(row), 1 << 16):
            r, c = row[i:i + (1 << 16)], node[i:i + (1 << 16)]
            known[r, c] = np.sqrt(((vectors[r] - index.centroids[c]) ** 2).sum(axis=1))


def home_lists(index: ListIndex, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and list of every copy: the closest list, and others across a near border.

    A list is left out where a chosen one is closer to it than the vector is: its
    queries find the vector there.
    """
    far = close_lists(index, vectors, BORDER)
    order = np.argsort(far, axis=1, kind="stable")[:, :COPIES]
    rows = np.arange(len(vectors))
    chosen = np.zeros(order.shape, bool)
    for k in range(order.shape[1]):
        distance = far[rows, order[:, k]]
        take = np.isfinite(distance)
        for j in range(k):
            between = np.sqrt(((index.centroids[order[:, k]] - index.centroids[order[:, j]]) ** 2).sum(axis=1))
            take &= ~chosen[:, j] | (between > distance)
        chosen[:, k] = take
    row, k = np.nonzero(chosen)
    return row, order[row, k]


def _ratio(index: ListIndex, sample: np.ndarray, ids: np.ndarray, trials: np.ndarray, trial_ids: np.ndarray, neighbours: int) -> float:
    """The ratio at which these trial vectors reach the wanted share of their neighbours in the sample."""
    far = squared_distances(trials, sample)
    far[trial_ids[:, None] == ids] = np.inf
    near = np.argsort(far, axis=1)[:, :min(neighbours, len(sample) - 1)]
    if not near.size:
        return 1.0
    to_lists = np.sqrt(squared_distances(trials, index.centroids))
    to_lists /= np.maximum(to_lists.min(axis=1, keepdims=True), 1e-12)
    # The least ratio at which any of a neighbour's lists is visited.
    needed = np.full(near.shape, np.inf)
    for k in range(near.shape[1]):
        row, home = home_lists(index, sample[near[:, k]])
        np.minimum.at(needed[:, k], row, to_lists[row, home])
    return float(np.quantile(needed, REACH))


def fit_lists(sample: np.ndarray, ids: np.ndarray, trials: np.ndarray, trial_ids: np.ndarray, lists: int, neighbours: int) -> ListIndex:
    """Lists for about this many equal parts, and the ratio at which both these queries and sampled vectors reach their neighbours.

    A few queries alone would say little about the others.
    """
    centroids = balanced_centroids(sample, lists)
    index = ListIndex(centroids, centroid_graph(centroids), 1.0)
    ratios = [_ratio(index, sample, ids, *some, neighbours) for some in ((trials, trial_ids), (sample[:TRIALS], ids[:TRIALS]))]
    return ListIndex(centroids, index.links, max(ratios))


def _vectors(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(float)


def _filed(points: DataFrame, index: Broadcast, shards: int) -> DataFrame:
    """Points (id, vector) under each list that holds them."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                row, home = home_lists(index.value, _vectors(part.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array(home % shards, pa.int32()), pa.array(home, pa.int32()),
                                                  *part.take(pa.array(row)).columns], ["shard", "list", "id", "vector"])

    return points.mapInArrow(file, f"shard int, list int, id long, vector {points.schema['vector'].dataType.simpleString()}")


def _visits(queries: DataFrame, index: Broadcast, shards: int) -> DataFrame:
    """Queries (id, vector) with the lists that they look into, one row for each shard that has any."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                row, home = np.nonzero(np.isfinite(close_lists(index.value, _vectors(part.column(1)), index.value.ratio)))
                order = np.lexsort((home % shards, row))
                row, home = row[order], home[order]
                group = row * shards + home % shards
                first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(home)), pa.int32()), pa.array(home, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(home[first] % shards, pa.int32()), lists, *part.take(pa.array(row[first])).columns],
                                                 ["shard", "lists", "id", "vector"])

    return queries.mapInArrow(visit, f"shard int, lists array<int>, id long, vector {queries.schema['vector'].dataType.simpleString()}")


def _nearest_in_tile(queries: pd.DataFrame, points: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """Of the points in the lists that each query visits here, the nearest ones but its own id, with exact distances."""
    found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    if len(queries) and len(points):
        all_a, all_b = (np.stack(t["vector"].to_numpy()).astype(float) for t in (queries, points))
        visited = np.concatenate(queries["lists"].to_numpy())
        visitor = np.repeat(np.arange(len(queries)), queries["lists"].map(len))
        a_ids, b_ids = queries["id"].to_numpy(), points["id"].to_numpy()
        for name, members in points.groupby("list").indices.items():
            visitors = visitor[visited == name]
            if not len(visitors):
                continue
            a, b, a_id, b_id = all_a[visitors], all_b[members], a_ids[visitors], b_ids[members]
            far = squared_distances(a, b)
            far[a_id[:, None] == b_id] = np.inf
            last = np.partition(far, min(neighbours, len(b)) - 1, axis=1)[:, min(neighbours, len(b)) - 1]
            # The rounding of the fast distances must not decide between near ties.
            slack = 1e-12 * ((a * a).sum(axis=1) + (b * b).sum(axis=1).max())
            row, at = np.nonzero((far <= (last + slack)[:, None]) & np.isfinite(far))
            score = np.sqrt(((a[row] - b[at]) ** 2).sum(axis=1))
            found.append(pd.DataFrame({"query_id": a_id[row], "vec_id": b_id[at], "score": score}))
    best = pd.concat(found).drop_duplicates().sort_values(["query_id", "score", "vec_id"])
    return best.groupby("query_id").head(neighbours)


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of rows with an id and a vector of finite numbers, not all 0, of the most common length."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    points = (table.select(column(vec_id).cast("long").alias("id"), column(vector).alias("vector"))
              .where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists("vector", odd)))
    lengths = points.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return points.where(F.size("vector") == (lengths["size"] if lengths else 0))


def nearest_neighbours(table: DataFrame, is_query, vec_id: str = "vec_id", vector: str = "embedding", neighbours: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` of the nearest rows found for every query.

    ``is_query`` is a condition on the column ``id``.  All rows are candidates
    but those with the query's own id; ties go to the smaller id.  See
    ``usable_vectors`` for the rows that take part.  Repeated rows count once.
    Fewer candidates than ``neighbours`` give as many rows; a table without
    usable vectors gives none.

    Of many equal vectors only the smallest ids can be among the nearest, so no
    more than those are filed, and large shards are cut into tiles.
    """
    spark = table.sparkSession
    ship_package(spark)
    points = usable_vectors(table, vec_id, vector)
    total = points.count()
    size = len(points.first()["vector"]) if total else 1
    wanted = max(SAMPLE_BYTES // (4 * size), SAMPLES_PER_LIST)
    order = F.xxhash64("id")
    some = points if total <= wanted else points.where(F.pmod(order, F.lit(1 << 20)) < min(1.1 * wanted / total, 1) * (1 << 20))
    taken = lambda rows, n: [c.combine_chunks() for c in rows.orderBy(order, "id").limit(n).select("id", "vector").toArrow().columns]
    ids, sample = taken(some, wanted)
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    lists = max(min(total // LIST_SIZE, len(sample) // SAMPLES_PER_LIST), 1)
    trial_ids, trials = taken(points.where(is_query), TRIALS)
    if not len(trials):
        return spark.createDataFrame([], schema)
    index = spark.sparkContext.broadcast(
        fit_lists(_vectors(sample), ids.to_numpy(), _vectors(trials), trial_ids.to_numpy(), lists, neighbours))

    tile = max(TILE_BYTES // (8 * size), 1)
    shards = min(max(SHARDS, total // tile), len(index.value.centroids))

    same = Window.partitionBy("vector").orderBy("id")
    distinct = points.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= neighbours + 1).drop("copy")
    filed = _filed(distinct, index, shards)
    visits = _visits(points.where(is_query).distinct(), index, shards)
    tiles = (filed.groupBy("shard").agg(F.ceil(F.count("*") / tile).cast("int").alias("blocks"))
             .join(visits.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_TILE).cast("int").alias("chunks")), "shard"))
    tiles = broadcast_if_small(tiles.checkpoint())
    part = lambda of: F.pmod(F.hash("id"), F.col(of))
    copies = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    left = visits.join(tiles, "shard").select("shard", part("chunks").alias("chunk"), copies("blocks").alias("block"), "id", "vector", "lists")
    right = filed.join(tiles, "shard").select("shard", copies("chunks").alias("chunk"), part("blocks").alias("block"), "id", "vector", "list")
    keys = ["shard", "chunk", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, b: _nearest_in_tile(a, b, neighbours), "query_id long, vec_id long, score double")
    # A vector found in several lists has one rank.
    ranked = found.withColumn("rank", F.dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return (ranked.where(F.col("rank") <= neighbours).dropDuplicates(["query_id", "rank"])
            .select("query_id", "rank", "vec_id", "score"))
