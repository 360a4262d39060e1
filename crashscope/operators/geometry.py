"""Route geometry: paths, projected segments, corridor boxes and lengths.

A route is an ordered list of (lon, lat) vertices. Segments join consecutive
vertices in projected space, and a corridor is every point closer than the
trip's buffer_m (a radius, in projected metres) to some segment. Segments of
supplied routes come from a window over each trip ordered by seq, which Spark
sorts with spilling; segments of decoded replies are built inside the row that
holds the decoded array, with no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashscope.functions.geo import mercator_x, mercator_y
from crashscope.functions.text import round_half_even_1
from crashscope.operators.execution import number_within, rows_at_most

SEGMENT_COLUMNS = ("seq", "x1", "y1", "x2", "y2")


def route_paths(route_vertices: DataFrame) -> DataFrame:
    """One row per trip: its path as {lon, lat} and {lat, lon} lists in seq order, and start.

    Repeated (trip_id, seq) rows are identical and stand next to each other once
    a trip's vertices are sorted, where one pass drops them.
    """
    grouped = route_vertices.groupBy("trip_id").agg(F.sort_array(F.collect_list(F.struct("seq", "lon", "lat"))).alias("v"))
    fresh = F.filter("v", lambda p, i: (i == 0) | (p["seq"] != F.get("v", i - 1)["seq"]))
    return path_columns(grouped.withColumn("v", fresh), "v", ["trip_id"])


def path_columns(df: DataFrame, vertices: str, keys: Sequence[str]) -> DataFrame:
    """path, latlon, start and count columns from an array of {seq, lon, lat} in order."""
    v = F.col(vertices)
    return df.select(
        *keys,
        F.transform(v, lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("path"),
        F.transform(v, lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon"))).alias("latlon"),
        F.get(v, 0)["lon"].alias("start_lon"),
        F.get(v, 0)["lat"].alias("start_lat"),
        F.size(v).cast("int").alias("n_vertices"),
    )


# A route with more vertices than this is cut into segments across tasks.
VERTICES_PER_TASK = 5_000_000


def route_segments(route_vertices: DataFrame, vertices_per_task: int = VERTICES_PER_TASK) -> DataFrame:
    """One row per pair of consecutive vertices of each supplied route, projected.

    seq is the first vertex's seq; the next vertex is the next higher seq, so
    gaps do not matter. A one-vertex route has no segment; zero-length
    segments from repeated coordinates are kept.

    Ordinary routes use a window over the trip ordered by seq; repeated
    (trip_id, seq) rows are identical and sort next to each other, so the pair
    a repeat forms with its twin (same seq) is dropped and the window is the
    only shuffle. Routes with more than vertices_per_task vertices (found by a
    partial count) are numbered across range partitions and each vertex is
    joined to the next by (trip_id, number), so no task holds a whole huge route.
    """
    projected = route_vertices.select("trip_id", "seq", mercator_x("lon").alias("x"), mercator_y("lat").alias("y"))
    counts = route_vertices.groupBy("trip_id").agg(F.count("*").alias("_n"))
    heavy = counts.filter(F.col("_n") > vertices_per_task).select("trip_id")
    if rows_at_most(heavy, 0):
        return _window_segments(projected)
    heavy = F.broadcast(heavy)
    light = _window_segments(projected.join(heavy, "trip_id", "left_anti"))
    return light.unionByName(_joined_segments(projected.join(heavy, "trip_id", "left_semi")))


def _window_segments(projected: DataFrame) -> DataFrame:
    w = Window.partitionBy("trip_id").orderBy("seq")
    nxt = projected.select(
        "trip_id",
        "seq",
        F.col("x").alias("x1"),
        F.col("y").alias("y1"),
        F.lead("seq").over(w).alias("seq2"),
        F.lead("x").over(w).alias("x2"),
        F.lead("y").over(w).alias("y2"),
    )
    return nxt.filter(F.col("seq2").isNotNull() & (F.col("seq2") != F.col("seq"))).drop("seq2")


def _joined_segments(projected: DataFrame) -> DataFrame:
    numbered = number_within(projected.dropDuplicates(["trip_id", "seq"]), "trip_id", "seq", "k")
    first = numbered.select("trip_id", "seq", F.col("x").alias("x1"), F.col("y").alias("y1"), "k")
    second = numbered.select("trip_id", (F.col("k") - 1).alias("k"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    return first.join(second, ["trip_id", "k"]).select("trip_id", "seq", "x1", "y1", "x2", "y2")


def segments_from_paths(paths: DataFrame, vertices: str, keys: Sequence[str]) -> DataFrame:
    """Segments of routes held as ordered vertex arrays, built inside each row."""
    v = F.col(vertices)
    pairs = F.when(
        F.size(v) >= 2,
        F.transform(
            F.sequence(F.lit(0), F.size(v) - 2),
            lambda i: F.struct(
                F.get(v, i)["seq"].alias("seq"),
                mercator_x(F.get(v, i)["lon"]).alias("x1"),
                mercator_y(F.get(v, i)["lat"]).alias("y1"),
                mercator_x(F.get(v, i + 1)["lon"]).alias("x2"),
                mercator_y(F.get(v, i + 1)["lat"]).alias("y2"),
            ),
        ),
    )
    return paths.select(*keys, F.explode(pairs).alias("s")).select(*keys, *[F.col("s")[c].alias(c) for c in SEGMENT_COLUMNS])


def route_corridors(segments: DataFrame, trips: DataFrame) -> DataFrame:
    """Each segment with its trip's radius and the box padded by that radius."""
    radius = trips.select("trip_id", "buffer_m").dropDuplicates(["trip_id"])
    joined = segments.join(radius, "trip_id")
    r = F.col("buffer_m")
    return joined.select(
        "trip_id",
        "seq",
        "buffer_m",
        (F.least("x1", "x2") - r).alias("min_x"),
        (F.least("y1", "y2") - r).alias("min_y"),
        (F.greatest("x1", "x2") + r).alias("max_x"),
        (F.greatest("y1", "y2") + r).alias("max_y"),
    )


def segment_length():
    return F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))


def route_length(segments: DataFrame, keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Projected length per route in km, rounded once, half-even on the exact binary value."""
    return segments.groupBy(*keys).agg(round_half_even_1(F.sum(segment_length()) / 1000).alias("distance_km"))
