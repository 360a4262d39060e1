"""Places where several pedestrians died close together, by density clustering over a grid.

A crash is a core if at least LEAST_CRASHES crashes, itself included, lie within the
radius. Cores linked by chains of near cores form one hotspot, and any other
crash near a core joins that of its nearest one.

Crashes at one point are first folded into one row. The grid's cells are so small that all
crashes of a cell are near each other, so a cell of LEAST_CRASHES or more holds only cores and its neighbours need not be
counted; only points in emptier cells look around, and each cell has few of those. Two
cells are linked if any of their cores are near. A few cores of each cell, one from each
sixteenth of it, settle this for nearly all neighbours; only where they are all too far apart, and
parts with further cores are not, are the cores of those parts compared.

Points meet their neighbours in tiles of several cells each way. Most lie well inside their tile and few in reach of
others, so each is copied two or three times, and not once for every cell around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashscope.functions.geo import mercator_x, mercator_y
from crashscope.operators.components import connected_components
from crashscope.operators.execution import materialize, skew_join
from crashscope.operators.filters import distinct_crashes, valid_coordinates

RADIUS = 200.0
LEAST_CRASHES = 3
# Cells per radius: the diagonal of a cell stays below the radius.
_CELLS = 1.5
_REACH = 2  # cells further off than this in x or y are out of the radius
_PARTS = 4  # a cell is cut into this many parts each way
_TILE = 12  # cells of a tile each way


def _near(radius: float) -> Column:
    return F.hypot(F.col("x") - F.col("x2"), F.col("y") - F.col("y2")) < radius


def _tile(cell: Column) -> Column:
    return F.floor(cell / _TILE)


def _tiled(points: DataFrame) -> DataFrame:
    """points with their tile, tx and ty."""
    return points.withColumns({"tx": _tile(F.col("cx")), "ty": _tile(F.col("cy"))})


def _around(points: DataFrame) -> DataFrame:
    """Each row once for every tile with cells in reach of its own, in tx and ty; the row's own columns get the suffix 2."""
    renamed = points.withColumnsRenamed({c: f"{c}2" for c in points.columns})
    tx, ty = (F.explode(F.sequence(_tile(F.col(c) - _REACH), _tile(F.col(c) + _REACH))) for c in ("cx2", "cy2"))
    return renamed.withColumn("tx", tx).withColumn("ty", ty)


def crash_hotspots(crashes: DataFrame, radius: float = RADIUS, least: int = LEAST_CRASHES) -> DataFrame:
    """One row per hotspot: its lowest core crash_id, deaths, mean position, years and most frequent factor.

    Distances are projected metres and must be below the radius. Crashes at exactly 0, 0 are unplaced and left
    out. A crash near several hotspots joins that of its nearest core, ties to the lowest crash_id.
    """
    side = radius / _CELLS
    placed = distinct_crashes(crashes, "LATITUDE", "LONGITUDE", "YEAR", "factor_label").filter(
        valid_coordinates() & ~((F.col("LATITUDE") == 0) & (F.col("LONGITUDE") == 0))
    )
    grouped = placed.groupBy(mercator_x("LONGITUDE").alias("x"), mercator_y("LATITUDE").alias("y"), "factor_label").agg(
        F.count("*").alias("n"),
        F.min("crash_id").alias("first_id"),
        F.sum("LATITUDE").alias("lat"),
        F.sum("LONGITUDE").alias("lon"),
        F.min("YEAR").alias("first_year"),
        F.max("YEAR").alias("last_year"),
    )
    by_label = materialize(grouped.withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)}))
    points = materialize(by_label.groupBy("x", "y", "cx", "cy").agg(F.sum("n").alias("n"), F.min("first_id").alias("first_id")))
    cores, others = _cores(points, radius, least)
    cells = materialize(cores.groupBy("cx", "cy").agg(F.min("first_id").alias("first_id")))
    linked = connected_components(_cell_links(cores, side, radius))
    named = cells.join(linked, cells["first_id"] == linked["node"], "left")
    hotspots = materialize(named.select("cx", "cy", F.coalesce("component", "first_id").alias("hotspot_id")))
    members = skew_join(cores, hotspots, ["cx", "cy"], salt_from="first_id").select("x", "y", "hotspot_id")
    joined = members.unionByName(_joining(others, cores, radius).join(hotspots, ["cx", "cy"]).select("x", "y", "hotspot_id"))
    return _summaries(by_label.join(joined, ["x", "y"]))


def _cores(points: DataFrame, radius: float, least: int) -> tuple[DataFrame, DataFrame]:
    """Points whose crashes are cores, and others that are not alone, both stored."""
    counts = points.groupBy("cx", "cy").agg(F.sum("n").alias("in_cell"))
    counted = materialize(skew_join(points, counts, ["cx", "cy"], salt_from="first_id"))
    crowded = F.col("in_cell") >= least
    lone = _around(counted.filter(~crowded).select("x", "y", "cx", "cy"))
    near = skew_join(_tiled(points), lone.drop("cx2", "cy2"), ["tx", "ty"], salt_from="first_id").filter(_near(radius))
    around = near.groupBy(F.col("x2").alias("x"), F.col("y2").alias("y")).agg(F.sum("n").alias("around"))
    checked = materialize(counted.filter(~crowded).join(around, ["x", "y"]))
    columns = points.columns
    found = checked.filter(F.col("around") >= least).select(columns)
    # A point that has no other in reach is near no core either.
    others = checked.filter((F.col("around") < least) & (F.col("around") > F.col("n"))).select(columns)
    return materialize(counted.filter(crowded).select(columns).unionByName(found)), others


def _cell_links(cores: DataFrame, side: float, radius: float) -> DataFrame:
    """Links a, b between the lowest crash_ids of neighbouring cells with cores near each other."""
    part = side / _PARTS
    parted = cores.withColumns({"px": F.floor(F.col("x") / part), "py": F.floor(F.col("y") / part)})
    first = F.min_by(F.struct("x", "y"), "first_id").alias("p")
    ends = parted.groupBy("cx", "cy", "px", "py").agg(first, F.min("first_id").alias("id"), (F.count("*") > 1).alias("more"))
    # A cell has few parts, so a window over them is small.
    named = ends.withColumn("cell", F.min("id").over(Window.partitionBy("cx", "cy")))
    parts = materialize(named.select("cell", "cx", "cy", "px", "py", "p.x", "p.y", "more"))
    ahead = (F.col("cx2") > F.col("cx")) | ((F.col("cx2") == F.col("cx")) & (F.col("cy2") > F.col("cy")))
    # How far apart two parts' nearest corners are: at least one part less than their numbers differ.
    gaps = [F.greatest(F.lit(0), F.abs(F.col(p) - F.col(f"{p}2")) - 1) * part for p in ("px", "py")]
    reachable = F.hypot(*gaps) < radius
    met = _tiled(parts).join(_around(parts), ["tx", "ty"]).filter(ahead & reachable)
    # All parts of two cells meet in one tile, so they are folded where they met.
    unsure = F.col("more") | F.col("more2")
    pairs = met.groupBy("tx", "ty", "cell", "cell2").agg(F.bool_or(_near(radius)).alias("near"), F.bool_or(unsure).alias("unsure"))
    settled = materialize(pairs.filter("near or unsure").select("cell", "cell2", "near"))
    here = parts.select("cell", "px", "py", "more")
    there = here.withColumnsRenamed({c: f"{c}2" for c in here.columns})
    open_parts = settled.filter("not near").join(here, "cell").join(there, "cell2").filter(reachable & unsure)
    points = parted.select("px", "py", "x", "y", "cx", "cy").join(parts.select("cx", "cy", "px", "py", "cell"), ["cx", "cy", "px", "py"])
    one = points.select("cell", "px", "py", "x", "y")
    two = one.withColumnsRenamed({c: f"{c}2" for c in one.columns})
    compared = open_parts.join(one, ["cell", "px", "py"]).join(two, ["cell2", "px2", "py2"]).filter(_near(radius))
    links = settled.filter("near").select("cell", "cell2").unionByName(compared.select("cell", "cell2").distinct())
    return links.toDF("a", "b")


def _joining(others: DataFrame, cores: DataFrame, radius: float) -> DataFrame:
    """Points that are no cores but near one: x, y, and the cell of the nearest."""
    around = _around(others.select("x", "y", "cx", "cy")).drop("cx2", "cy2")
    pairs = skew_join(_tiled(cores), around, ["tx", "ty"], salt_from="first_id").filter(_near(radius))
    distance = F.hypot(F.col("x") - F.col("x2"), F.col("y") - F.col("y2"))
    nearest = pairs.groupBy("x2", "y2").agg(F.min_by(F.struct("cx", "cy"), F.struct(distance.alias("d"), "first_id")).alias("c"))
    return nearest.select(F.col("x2").alias("x"), F.col("y2").alias("y"), "c.cx", "c.cy")


def _summaries(rows: DataFrame) -> DataFrame:
    """Hotspots from their points' figures by label."""
    sums = {"n": F.sum, "lat": F.sum, "lon": F.sum, "first_year": F.min, "last_year": F.max}
    labels = rows.groupBy("hotspot_id", "factor_label").agg(*(f(c).alias(c) for c, f in sums.items()))
    known = F.when(F.col("factor_label").isNotNull(), F.struct((-F.col("n")).alias("n"), "factor_label"))
    whole = labels.groupBy("hotspot_id").agg(*(f(c).alias(c) for c, f in sums.items()), F.min(known).alias("top"))
    return whole.select(
        "hotspot_id",
        F.col("n").alias("deaths"),
        (F.col("lat") / F.col("n")).alias("lat"),
        (F.col("lon") / F.col("n")).alias("lon"),
        "first_year",
        "last_year",
        F.col("top.factor_label").alias("top_factor"),
    )
