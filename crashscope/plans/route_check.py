"""The route-check job for a table of trips.

geocode (stored replies) -> route (stored replies) -> decode -> corridor join
-> per-trip length, deaths and dominant factor.

Trips that share a request (same profile and end points) share one decoded
route, and trips that also share buffer_m share one corridor: the corridor
join runs once per distinct (request, buffer_m) unit and its hits fan back out
to the trips, so a popular request never multiplies the spatial work. A decoded
path is stored once, by request, and joined only where the path itself is
needed; trips carry its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashscope.functions.text import round_half_even_1
from crashscope.operators.corridor import corridor_hits, crash_points
from crashscope.operators.execution import materialize, skew_join
from crashscope.operators.filters import distinct_crashes
from crashscope.operators.geometry import path_columns, segment_length, segments_from_paths
from crashscope.operators.layers import MARKER_SOURCE_COLUMNS, ROUTE_STYLE, markers
from crashscope.operators.replies import REQUEST_KEY
from crashscope.operators.trips import path_length, stored_routes, trip_outcomes
from crashscope.plans.given_routes import factor_counts_of_hits, hit_records, hit_totals, ordered_hits, route_headline

UNIT_KEY = (*REQUEST_KEY, "buffer_m")
SUMMARY_COLUMNS = ("trip_id", "status", "error", "details", "distance_km", "deaths", "dominant_factor", "headline")


@dataclass
class RouteCheck:
    """The route check's tables.

    summary has a row per trip, hits a row per crash in a trip's corridor (keys and label, and with positions where it
    lies along the path), ok_trips the trips with a route, by request, and outcomes every trip's status. routes
    holds each request's decoded path once.
    """

    summary: DataFrame
    hits: DataFrame
    ok_trips: DataFrame
    outcomes: DataFrame
    routes: DataFrame

    def hit_table(self, crashes: DataFrame) -> DataFrame:
        """trip_id, pos and the full record of every hit."""
        ordered = ordered_hits(self.hits.select("trip_id", "crash_id"))
        return hit_records(ordered, crashes).select("trip_id", "pos", *crashes.columns)

    def paths(self) -> DataFrame:
        return trip_paths(self.ok_trips, self.routes)


def trip_paths(ok_trips: DataFrame, routes: DataFrame) -> DataFrame:
    """The path of every routed trip, in both axis orders, with its start point."""
    paths = routes.select(*REQUEST_KEY, "v")
    return path_columns(skew_join(ok_trips.select("trip_id", *REQUEST_KEY), paths, REQUEST_KEY, salt_from="trip_id"), "v", ["trip_id"])


def route_check_tables(
    crashes: DataFrame, trips: DataFrame, geocode_responses: DataFrame, route_responses: DataFrame, positions: bool = False
) -> RouteCheck:
    """Check all trips. The replies, the trips and the corridor hits are each worked out and stored once for all tables.

    positions adds to the hits their distance from the path and their position along it.
    """
    routes = materialize(stored_routes(route_responses).withColumn("length", path_length("v")))
    outcomes = materialize(trip_outcomes(trips, geocode_responses, routes))
    ok_trips = outcomes.filter(F.col("status") == "ok").select("trip_id", *UNIT_KEY, "length")
    units = ok_trips.select(*UNIT_KEY).distinct().join(routes.select(*REQUEST_KEY, "v"), list(REQUEST_KEY))
    segments = segments_from_paths(units, "v", list(UNIT_KEY))
    if positions:
        before = Window.partitionBy(*UNIT_KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        segments = segments.withColumn("start", F.coalesce(F.sum(segment_length()).over(before), F.lit(0.0)))
    points = crash_points(crashes, "factor_label")
    unit_hits = materialize(
        corridor_hits(points, segments, list(UNIT_KEY), "buffer_m", carry=["factor_label"], start="start" if positions else None)
    )
    # Fan the unit hits back out to the trips; a popular unit is split across tasks.
    hits = skew_join(ok_trips, unit_hits, list(UNIT_KEY), salt_from="trip_id").select(
        "trip_id", "crash_id", "factor_label", *(["position", "distance"] if positions else [])
    )

    summary = summarise(outcomes, hits)
    return RouteCheck(summary=summary, hits=hits, ok_trips=ok_trips, outcomes=outcomes, routes=routes)


def summarise(outcomes: DataFrame, hits: DataFrame) -> DataFrame:
    """One summary row per trip from the trips' outcomes and their hits (trip_id, crash_id, factor_label)."""
    totals = hit_totals(hits)
    ok = F.col("status") == "ok"
    joined = outcomes.withColumn("distance_km", round_half_even_1(F.col("length") / 1000)).join(totals, "trip_id", "left")
    deaths = F.when(ok, F.coalesce(F.col("hits"), F.lit(0))).cast("bigint")
    return joined.select(
        "trip_id",
        "status",
        "error",
        "details",
        F.when(ok, F.col("distance_km")).alias("distance_km"),
        deaths.alias("deaths"),
        F.when(ok, F.col("dominant_factor")).alias("dominant_factor"),
        F.when(ok, route_headline(deaths, F.col("buffer_m"), F.col("distance_km"))).alias("headline"),
    )


def route_check(crashes, trips, geocode_responses, route_responses) -> DataFrame:
    """One summary row per trip: status, error, details, distance_km, deaths, dominant factor, headline."""
    return route_check_tables(crashes, trips, geocode_responses, route_responses).summary


def route_check_hits(crashes, trips, geocode_responses, route_responses) -> DataFrame:
    rc = route_check_tables(crashes, trips, geocode_responses, route_responses)
    return rc.hit_table(crashes)


def route_check_factor_counts(crashes, trips, geocode_responses, route_responses) -> DataFrame:
    rc = route_check_tables(crashes, trips, geocode_responses, route_responses)
    return factor_counts_of_hits(rc.hits)


def route_check_markers(crashes, trips, geocode_responses, route_responses) -> DataFrame:
    rc = route_check_tables(crashes, trips, geocode_responses, route_responses)
    full = hit_records(rc.hits.select("trip_id", "crash_id"), crashes.select("crash_id", *MARKER_SOURCE_COLUMNS))
    return markers(full.select("trip_id", "crash_id", *MARKER_SOURCE_COLUMNS), ROUTE_STYLE)


def route_check_paths(trips, geocode_responses, route_responses) -> DataFrame:
    """The decoded path of every ok trip in both axis orders, with its start point."""
    routes = materialize(stored_routes(route_responses))
    outcomes = trip_outcomes(trips, geocode_responses, routes)
    return trip_paths(outcomes.filter(F.col("status") == "ok"), routes)


def write_route_check(rc: RouteCheck, crashes: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write the summary, the hit table and the ok trips' paths under out_dir."""
    rc.summary.write.mode(mode).parquet(f"{out_dir}/summary")
    rc.hit_table(crashes).write.mode(mode).parquet(f"{out_dir}/hits")
    rc.paths().write.mode(mode).parquet(f"{out_dir}/paths")


def route_hotspots(crashes, trips, geocode_responses, route_responses) -> DataFrame:
    """Crashes inside the corridors of routed trips, with how many distinct trips pass each one.

    Places that many requested routes pass are where a countermeasure reaches
    the most people; the label and position come from the crash record.
    """
    rc = route_check_tables(crashes, trips, geocode_responses, route_responses)
    passing = rc.hits.groupBy("crash_id").agg(F.count("*").alias("trips"))
    details = distinct_crashes(crashes, "LATITUDE", "LONGITUDE", "factor_label")
    return passing.join(details, "crash_id").select(
        "crash_id", "trips", F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"), "factor_label"
    )


def danger_profile(rc: RouteCheck) -> DataFrame:
    """Deaths and the dominant factor for every kilometre of every routed trip, from hits with positions."""
    last = F.floor(F.col("length") / 1000).cast("int")
    stretches = rc.ok_trips.select("trip_id", last.alias("last"))
    km = F.least(F.floor(F.col("position") / 1000).cast("int"), F.col("last"))
    totals = hit_totals(rc.hits.join(stretches, "trip_id").select("trip_id", km.alias("km"), "factor_label"), ["trip_id", "km"])
    grid = stretches.select("trip_id", F.explode(F.sequence(F.lit(0), "last")).alias("km"))
    deaths = F.coalesce("hits", F.lit(0)).cast("bigint")
    return grid.join(totals, ["trip_id", "km"], "left").select("trip_id", "km", deaths.alias("deaths"), F.col("dominant_factor").alias("top_factor"))


def write_danger_profile(rc: RouteCheck, out_dir: str) -> None:
    """Write the profile, and all hits sorted by trip and position along its path."""
    danger_profile(rc).write.mode("overwrite").parquet(f"{out_dir}/profile")
    hits = rc.hits.select("trip_id", "position", "distance", "crash_id", "factor_label")
    travel_order = hits.repartitionByRange("trip_id", "position").sortWithinPartitions("trip_id", "position", "crash_id")
    travel_order.write.mode("overwrite").parquet(f"{out_dir}/hits")


def route_risk_by_profile(crashes, trips, geocode_responses, route_responses) -> DataFrame:
    """Routed trips, projected km, corridor deaths and deaths per km by profile and corridor radius."""
    rc = route_check_tables(crashes, trips, geocode_responses, route_responses)
    ok = rc.summary.filter(F.col("status") == "ok").join(
        rc.outcomes.select("trip_id", "profile", "buffer_m"), "trip_id"
    )
    agg = ok.groupBy("profile", "buffer_m").agg(
        F.count("*").alias("trips"),
        # Lengths carry one decimal; the sum is reported to 6.
        F.round(F.sum("distance_km"), 6).alias("km"),
        F.sum("deaths").alias("deaths"),
    )
    return agg.withColumn("deaths_per_km", F.when(F.col("km") > 0, F.col("deaths") / F.col("km")))
