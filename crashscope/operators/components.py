"""Connected components of a table of links, by joins alone.

Each round rewires every node to the smallest neighbour it has seen, first among
its larger neighbours (large star), then among its smaller ones (small star).
Both keep every component connected, and the links of a component end as a star
around its smallest node after a few rounds, about the logarithm of the longest
path. No task ever holds a whole component: the links of a node with very many of
them are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.operators.execution import discard, materialize, skew_join


def connected_components(links: DataFrame) -> DataFrame:
    """The columns node and component for every node of links (columns a and b, any orderable type).

    A component is named by its smallest node. Repeated links and links of a
    node to itself are allowed; links with a null end are ignored.
    """
    # Every round reads its links several times; the first ones may come from a costly search, which runs once.
    proper = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    pairs, seen = materialize(_small_star(proper)), None
    discard(proper)
    while (now := _digest(pairs)) != seen:
        last, seen = pairs, now
        # Stored in between, as each half reads its input several times, and plans within plans take the Spark driver's memory.
        wired = materialize(_large_star(last))
        discard(last)
        pairs = materialize(_small_star(wired))
        discard(wired)
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return skew_join(both, least, ["a"], salt_from="b").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("low"))
    moved = skew_join(pairs, least, ["a"], salt_from="b").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()
