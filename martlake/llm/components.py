"""Connected components of links between whole numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import session


def local(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``size`` nodes over the links one[i] - other[i]."""
    label = np.arange(size)
    while len(one):
        least = np.minimum(label[one], label[other])
        new = label.copy()
        np.minimum.at(new, label[one], least)
        np.minimum.at(new, label[other], least)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang each node's larger neighbours, then its smaller ones, on the smallest it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return small.union(least).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it is connected to.

    A node is only ever compared with the minimum of its neighbours, so a node
    with very many links costs one partial minimum per task. Each round is
    written to the checkpoint folder; their number grows with the logarithm
    of the longest chain.
    """
    links = session.stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), "links")
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
        links = session.stage(_stars(links), "links")
