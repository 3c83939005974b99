"""Connected components of an undirected link table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_LINKS = 1 << 16


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace one partition's links by links from each node to the smallest one it reaches there."""
    parent: dict = {}

    def root(x):
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["root"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    rows = [(x, root(x)) for x in list(parent)]
    yield pd.DataFrame([r for r in rows if r[0] != r[1]], columns=["node", "root"], dtype="int64")


def _is_star(links: DataFrame) -> bool:
    """True when every node has one root and no root has one itself."""
    sides = links.selectExpr("node x", "1 up").union(links.selectExpr("root x", "0 up"))
    return (sides.groupBy("x").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
            .where("up > 1 or (up = 1 and n > 1)").isEmpty())


def component_roots(links: DataFrame) -> DataFrame:
    """For links of two long columns ``node`` and ``root``: the smallest node that each linked node reaches.

    Smallest nodes themselves and unlinked ones have no row.  Links are first
    joined inside tasks of ``TASK_LINKS``, which leaves fewer links than nodes in
    each.  Every round then moves each link from its smaller end to that end's own
    smallest neighbour and joins the links of one node, until only stars are left.
    No round adds links; they are checkpointed between rounds and never gathered
    in one place.
    """
    links = links.checkpoint()
    links = (links.repartition(links.count() // TASK_LINKS + 1)
             .mapInPandas(_forest, "node long, root long").checkpoint())
    while not _is_star(links):
        above = links.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("above"))
        links = (links.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root"))
                 .distinct().repartition("node").mapInPandas(_forest, "node long, root long").checkpoint())
    return links
