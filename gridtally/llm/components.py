"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.config import materialize

#: Batches of links that a task contracts at once.
BATCHES = 16


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces some batches' links by one from each node to the smallest node it reaches within them."""
    while some := list(islice(batches, BATCHES)):
        batch = pa.Table.from_batches(some)
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            top = node
            while (above := parent.setdefault(top, top)) != top:
                top = above
            while parent[node] != top:
                parent[node], node = top, parent[node]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        links = [(n, r) for n in parent if (r := root(n)) != n]
        columns = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "link"])


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (two columns of longs).

    Links are replaced in turns by links of larger and of smaller neighbours to the smallest neighbour
    ("stars"), which keeps components and ends with one star for each.  Nodes with many links cost no
    more than a minimum over them.
    """
    a, b = links.columns
    edges = links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("link")).where("node != link")
    edges = materialize(edges.mapInArrow(_contract, "node long, link long"), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("link").alias("node"), F.col("node").alias("link")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("link")).alias("low"))
        larger = both.where("link > node").join(lowest, "node").select(F.col("link").alias("node"), F.col("low").alias("link"))
        larger = materialize(larger.where("node != link").distinct(), "components")
        lowest = larger.groupBy("node").agg(F.min("link").alias("low"))
        smaller = larger.join(lowest, "node").select(F.col("link").alias("node"), F.col("low").alias("link"))
        stars = materialize(
            smaller.unionByName(lowest.withColumnRenamed("low", "link")).where("node != link").distinct(), "components")
        # Done when every node has one link, and none to a node that has a link itself.
        tops = stars.select(F.col("link").alias("node")).distinct()
        if stars.count() == lowest.count() and stars.join(tops, "node", "left_semi").isEmpty():
            break
        edges = stars
    return stars.withColumnRenamed("link", "component").unionByName(tops.withColumn("component", F.col("node")))
