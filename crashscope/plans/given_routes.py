"""Corridor jobs for trips that come with their own route geometry (route_vertices).

Segments come from a window over each trip ordered by seq; the radius is the
trip's buffer_m. Hit tables hold keys only (trip_id, crash_id, label) and fetch
full crash records at the end, so narratives are read only for hits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.functions.text import one_decimal_text
from crashscope.operators.corridor import corridor_candidates as candidate_pairs
from crashscope.operators.corridor import corridor_hits, crash_points
from crashscope.operators.execution import materialize, number_rows, rows_at_most, skew_join
from crashscope.operators.filters import distinct_crashes
from crashscope.operators.geometry import route_length, route_segments
from crashscope.operators.layers import MARKER_SOURCE_COLUMNS, ROUTE_STYLE, markers

# Corridor widths the route form offers.
FORM_WIDTHS = (50, 100, 200, 400)


def trip_radius(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id", "buffer_m").dropDuplicates(["trip_id"])


def radius_segments(route_vertices: DataFrame, trips: DataFrame) -> DataFrame:
    """Segments of supplied routes whose trip is in trips, with its buffer_m."""
    return route_segments(route_vertices).join(trip_radius(trips), "trip_id")


def corridor_join(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """(trip_id, crash_id) of every crash inside a supplied route's corridor, once per trip."""
    points = crash_points(crashes, *carry)
    return corridor_hits(points, radius_segments(route_vertices, trips), ["trip_id"], "buffer_m", carry=carry)


# Round parts of the buffer polygon: chords per quarter circle.
BUFFER_CHORDS_PER_QUARTER = 16


def corridor_join_buffer_polygon(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Corridor hits with round ends and corners drawn as polygons of 16 chords per quarter circle.

    Matches a polygonal buffer of the route: pairs can differ from the exact
    corridor only for crashes within 0.12% of the radius from its edge.
    """
    points = crash_points(crashes)
    return corridor_hits(
        points, radius_segments(route_vertices, trips), ["trip_id"], "buffer_m", chords_per_quarter=BUFFER_CHORDS_PER_QUARTER
    )


def corridor_candidates(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """(trip_id, seq, crash_id) for each crash inside a segment's padded box."""
    return candidate_pairs(crash_points(crashes), radius_segments(route_vertices, trips), ["trip_id"], "buffer_m")


# Distinct hit crash_ids broadcast to the crash scan at most.
MAX_BROADCAST_HIT_IDS = 2_000_000


def hit_records(hits: DataFrame, crashes: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_HIT_IDS) -> DataFrame:
    """Hits with every column of their crash; only hit crashes are read in full.

    The hits are stored first and their
    distinct crash_ids counted: up to max_broadcast_ids they are broadcast to a
    semi join, so the wide crash table is filtered where it is read and never
    shuffled whole; beyond that both sides are shuffled on crash_id.
    """
    hits = materialize(hits)
    ids = hits.select("crash_id").distinct()
    if rows_at_most(ids, max_broadcast_ids):
        ids = F.broadcast(ids)
    records = distinct_crashes(crashes.join(ids, "crash_id", "left_semi"), *crashes.columns)
    # A crash on a popular street can be a hit of very many trips.
    return skew_join(hits, records, ["crash_id"], salt_from="trip_id")


def corridor_crashes(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Every corridor hit with the full crash record; ped_age stays as stored."""
    hits = corridor_join(route_vertices, trips, crashes)
    full = hit_records(hits, crashes)
    return full.select("trip_id", *crashes.columns)


def ordered_hits(hits: DataFrame, key: str = "trip_id") -> DataFrame:
    """pos numbers each route's hits by ascending crash_id, the source-row order.

    A route with a very large number of hits is numbered across range
    partitions instead of in a single task (see number_rows).
    """
    return number_rows(hits, key, "crash_id", "pos")


def routed_trips(route_vertices: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips in trips whose supplied route has at least one segment."""
    return radius_segments(route_vertices, trips).select("trip_id").distinct()


def counts_with_zeros(routes: DataFrame, hits: DataFrame, keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    counted = hits.groupBy(*keys).agg(F.count("*").alias("deaths"))
    return routes.join(counted, list(keys), "left").withColumn("deaths", F.coalesce(F.col("deaths"), F.lit(0)).cast("bigint"))


def corridor_counts(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Hits per supplied route, 0 for a route with none."""
    hits = corridor_join(route_vertices, trips, crashes)
    return counts_with_zeros(routed_trips(route_vertices, trips), hits)


def factor_counts_of_hits(hits: DataFrame, keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Hits per route and non-null label: the corridor risk pattern."""
    labelled = hits.filter(F.col("factor_label").isNotNull())
    return labelled.groupBy(*keys, "factor_label").agg(F.count("*").alias("deaths"))


def hit_totals(hits: DataFrame, keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Per route: hits (all of them) and the dominant label with ties to the first label.

    One aggregation by (route, label) feeds both numbers, so the hits are
    computed once even though the total also counts unlabelled hits.
    """
    per_label = hits.groupBy(*keys, "factor_label").agg(F.count("*").alias("n"))
    labelled = F.col("factor_label").isNotNull()
    order = F.when(labelled, F.struct((-F.col("n")).alias("d"), F.col("factor_label")))
    return per_label.groupBy(*keys).agg(
        F.sum("n").alias("hits"),
        F.min_by(F.when(labelled, F.col("factor_label")), order).alias("dominant_factor"),
    )


def dominant_of_counts(counts: DataFrame, keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    """The label with most hits per route, ties to the label first in code-point order."""
    best = counts.groupBy(*keys).agg(
        F.min_by(F.struct("factor_label", "deaths"), F.struct((-F.col("deaths")).alias("d"), F.col("factor_label"))).alias("b")
    )
    return best.select(*keys, F.col("b.factor_label").alias("dominant_factor"), F.col("b.deaths").alias("deaths"))


def corridor_factor_counts(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame) -> DataFrame:
    return factor_counts_of_hits(corridor_join(route_vertices, trips, crashes, carry=["factor_label"]))


def dominant_factor(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame) -> DataFrame:
    return dominant_of_counts(corridor_factor_counts(route_vertices, trips, crashes))


def corridor_marker_table(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Route-style markers (radius 6, opacity 0.9) for every corridor hit."""
    hits = corridor_join(route_vertices, trips, crashes)
    full = hit_records(hits, crashes.select("crash_id", *MARKER_SOURCE_COLUMNS))
    return markers(full.select("trip_id", "crash_id", *MARKER_SOURCE_COLUMNS), ROUTE_STYLE)


def hits_by_buffer_width(route_vertices: DataFrame, crashes: DataFrame, widths: Sequence[int] = FORM_WIDTHS) -> DataFrame:
    """Corridor counts of every supplied route at each form width, 0 included.

    One corridor join at the widest radius measures each hit's distance; the
    narrower counts are read off those distances, so the crash table is joined once.
    """
    widest = max(widths)
    segments = route_segments(route_vertices).withColumn("buffer_m", F.lit(widest))
    hits = corridor_hits(crash_points(crashes), segments, ["trip_id"], "buffer_m", with_distance=True)
    per_trip = hits.groupBy("trip_id").agg(
        *[F.count(F.when(F.col("distance") < w, 1)).alias(f"w{w}") for w in widths]
    )
    routes = segments.select("trip_id").distinct()
    filled = routes.join(per_trip, "trip_id", "left")
    rows = F.array(*[F.struct(F.lit(w).cast("int").alias("buffer_m"), F.coalesce(F.col(f"w{w}"), F.lit(0)).cast("bigint").alias("deaths")) for w in widths])
    return filled.select("trip_id", F.explode(rows).alias("r")).select("trip_id", "r.buffer_m", "r.deaths")


def route_headline(deaths, buffer_m, distance_km):
    return F.concat(
        deaths.cast("string"),
        F.lit(" pedestrian deaths within "),
        buffer_m.cast("string"),
        F.lit(" m of this "),
        one_decimal_text(distance_km),
        F.lit(" km route"),
    )


def given_route_check(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per supplied route: status, length, deaths, dominant factor and headline."""
    radius = trip_radius(trips)
    base = route_vertices.select("trip_id").distinct().join(radius, "trip_id")
    segments = route_segments(route_vertices).join(radius, "trip_id")
    lengths = route_length(segments)
    hits = corridor_hits(crash_points(crashes, "factor_label"), segments, ["trip_id"], "buffer_m", carry=["factor_label"])
    totals = hit_totals(hits)
    # A route is ok when it has a segment, that is two distinct vertices.
    ok = F.col("distance_km").isNotNull()
    joined = base.join(lengths, "trip_id", "left").join(totals, "trip_id", "left")
    deaths = F.when(ok, F.coalesce(F.col("hits"), F.lit(0))).cast("bigint")
    return joined.select(
        "trip_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("routing_failed")).alias("status"),
        F.when(ok, F.col("distance_km")).alias("distance_km"),
        deaths.alias("deaths"),
        F.when(ok, F.col("dominant_factor")).alias("dominant_factor"),
        F.when(ok, route_headline(deaths, F.col("buffer_m"), F.col("distance_km"))).alias("headline"),
    )


def write_given_route_check(route_vertices: DataFrame, trips: DataFrame, crashes: DataFrame, out_dir: str) -> None:
    """Write the per-trip summary and the hit table (full crash records) under out_dir."""
    given_route_check(route_vertices, trips, crashes).write.mode("overwrite").parquet(f"{out_dir}/summary")
    corridor_crashes(route_vertices, trips, crashes).write.mode("overwrite").parquet(f"{out_dir}/hits")
