"""Shards of near-equal size that never tear apart rows that belong together.

Best-fit-decreasing bin packing: groups, largest first, go to the shard with the
least room left that still holds them; the shards' remaining room is kept in a
search tree. Packing is sequential, so it only sees a bounded number of items: a
group is an item of its own if it fills at least one in ITEMS_PER_SHARD parts of a shard,
and all smaller groups are first gathered by hash into as many bundles. A group
larger than a whole shard, which no shard could hold, is cut by row into parts that
fit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashscope.operators.execution import materialize

ITEMS_PER_SHARD = 1000
#: Rows that one task numbers at a time.
ROWS_PER_CELL = 50_000


class Room:
    """The shards by remaining room: a treap whose nodes are [key, priority, left, right]."""

    def __init__(self, keys: Iterable[tuple[int, int]]):
        self.root = None
        for key in keys:
            self.add(key)

    def add(self, key: tuple[int, int]) -> None:
        low, high = self._split(self.root, key)
        node = [key, (key[0] * 0x9E3779B1 + key[1] * 0x85EBCA6B) % 4294967291, None, None]
        self.root = self._join(self._join(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest key with room for size, or None."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        first = high
        while first[2]:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self.root = self._join(low, rest)
        return first[0]

    def _split(self, node, key):
        """Nodes below key, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high


def best_fit_decreasing(sizes: list[int], capacity: int, shards: int) -> list[int] | None:
    """The shard of each size, or None if they don't fit into shards of this capacity."""
    room = Room((capacity, s) for s in range(shards))
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = room.take_tightest(sizes[i])
        if found is None:
            return None
        out[i] = found[1]
        room.add((found[0] - sizes[i], found[1]))
    return out


def tightest_fit(sizes: list[int], shards: int) -> list[int]:
    """Pack with the smallest capacity that works, to about one part in 10,000 above the mean."""
    mean = -(-sum(sizes) // shards)
    capacity, slack = max([mean, *sizes]), max(1, mean // 10_000)
    while (found := best_fit_decreasing(sizes, capacity, shards)) is None:
        capacity, slack = capacity + slack, 2 * slack
    return found


def assign_shards(rows: DataFrame, shards: int, group: Column, size: Column, order: Column) -> DataFrame:
    """rows with shard (int, from 0) and slot (long, gapless from 0 within the shard).

    Rows of equal group share a shard unless they exceed the mean shard. Sizes
    are whole numbers from 0. order spreads and sorts the rows of a shard; equal
    values are in no fixed order. Columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    sized = rows.withColumns({"_group": F.xxhash64(group), "_size": size.cast("long"), "_order": order})
    stored = materialize(sized)
    groups = materialize(stored.groupBy("_group").agg(F.sum("_size").alias("_bytes")))
    total = groups.agg(F.sum("_bytes")).first()[0] or 0
    least = max(1, -(-total // (shards * ITEMS_PER_SHARD)))
    parts = F.ceil(F.col("_bytes") * shards / F.lit(max(1, total))).cast("int")
    large = groups.filter(F.col("_bytes") >= least).select("_group", "_bytes", parts.alias("_parts"))
    bundle = F.pmod("_group", F.lit(shards * ITEMS_PER_SHARD)).cast("int")
    small = groups.filter(F.col("_bytes") < least).groupBy(bundle.alias("_bundle")).agg(F.sum("_bytes").alias("_bytes"))

    # Either list has at most shards * ITEMS_PER_SHARD rows.
    cut = stored.join(F.broadcast(large.filter("_parts > 1")), "_group").groupBy("_group", _part().alias("_part")).agg(F.sum("_size").alias("_bytes"))
    items = [
        *((r["_group"], 0, r["_bytes"]) for r in large.filter("_parts = 1").collect()),
        *((r["_group"], r["_part"], r["_bytes"]) for r in cut.collect()),
    ]
    bundles = [(r["_bundle"], r["_bytes"]) for r in small.collect()]
    found = tightest_fit([x[-1] for x in [*items, *bundles]], shards)

    spark = rows.sparkSession
    by_group = spark.createDataFrame(
        [(g, p, s) for (g, p, _), s in zip(items, found)], "_group long, _part int, _own int"
    )
    by_bundle = spark.createDataFrame([(b, s) for (b, _), s in zip(bundles, found[len(items) :])], "_bundle int, _shared int")
    placed = (
        stored.join(F.broadcast(large.select("_group", "_parts")), "_group", "left")
        .withColumns({"_part": F.coalesce(_part(), F.lit(0)), "_bundle": bundle})
        .join(F.broadcast(by_group), ["_group", "_part"], "left")
        .join(F.broadcast(by_bundle), "_bundle", "left")
        .withColumn("shard", F.coalesce("_own", "_shared"))
    )
    cells = max(1, stored.count() // (shards * ROWS_PER_CELL))
    numbered = number_slots(placed.withColumn("_cell", F.pmod(F.xxhash64("_order", "_size"), F.lit(cells)).cast("int")))
    return numbered.select(*rows.columns, "shard", "slot")


def _part() -> Column:
    return F.pmod(F.xxhash64("_order", "_group"), F.col("_parts")).cast("int")


def number_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, cell by cell, so no task sorts a whole shard."""
    counts = placed.groupBy("shard", "_cell").count()
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_order", "_size"))
    return placed.withColumn("_row", within).join(first, ["shard", "_cell"]).withColumn("slot", F.col("_first") + F.col("_row") - 1)
