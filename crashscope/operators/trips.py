"""Trip requests: blank checks, address lookup, route lookup and status.

Instead of one trip at a time with blocking web calls, a whole table of trips
is resolved at once with joins against the stored replies. Each trip's two addresses become two rows, so one join against
the places table resolves both; the grouping by trip_id that folds them back
also removes repeated trip rows. A popular address is a skewed join key, which
Spark's adaptive execution splits at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.functions.geo import mercator_x, mercator_y
from crashscope.functions.text import is_blank
from crashscope.operators.execution import skew_join
from crashscope.operators.replies import REQUEST_KEY, extract_places, extract_routes, with_vertices

TRIP_COLUMNS = ("trip_id", "origin", "destination", "profile", "buffer_m")

BLANK_ERROR = "Please enter both locations."
NOT_FOUND_ERROR = "Could not find location: "
ROUTING_ERROR = "Routing failed."
NO_ROUTE_ERROR = "No route found."


def validate_trips(trips: DataFrame) -> DataFrame:
    """One row per trip: is_blank when either address is null, empty or white space only."""
    rows = trips.select("trip_id", "origin", "destination").dropDuplicates(["trip_id"])
    return rows.select("trip_id", (is_blank(F.col("origin")) | is_blank(F.col("destination"))).alias("is_blank"))


def resolve_endpoints(trips: DataFrame, places: DataFrame) -> DataFrame:
    """One row per trip with its request columns, is_blank and both resolved end points.

    places: address, found, lon, lat (see extract_places). An address is
    looked up exactly as stored; null, unknown or not found gives null
    coordinates.
    """
    ends = trips.select(
        *TRIP_COLUMNS,
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_origin"), F.col("origin").alias("address")),
                F.struct(F.lit(False).alias("is_origin"), F.col("destination").alias("address")),
            )
        ).alias("e"),
    ).select(*TRIP_COLUMNS, "e.is_origin", "e.address")
    # lon and lat are null for an address that was not found; a popular
    # address is split across tasks.
    looked_up = skew_join(ends, places.select("address", "lon", "lat"), ["address"], "left", salt_from="trip_id")

    def pick(is_origin: bool, c: str):
        return F.max(F.when(F.col("is_origin") == F.lit(is_origin), F.col(c)))

    per_trip = looked_up.groupBy("trip_id").agg(
        F.any_value("origin").alias("origin"),
        F.any_value("destination").alias("destination"),
        F.any_value("profile").alias("profile"),
        F.any_value("buffer_m").alias("buffer_m"),
        pick(True, "lon").alias("o_lon"),
        pick(True, "lat").alias("o_lat"),
        pick(False, "lon").alias("d_lon"),
        pick(False, "lat").alias("d_lat"),
    )
    return per_trip.withColumn("is_blank", is_blank(F.col("origin")) | is_blank(F.col("destination")))


def geocode_trips(trips: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """One row per trip: o_lon, o_lat, d_lon, d_lat from the stored geocoder replies."""
    ends = resolve_endpoints(trips, extract_places(geocode_responses))
    return ends.select("trip_id", "o_lon", "o_lat", "d_lon", "d_lat")


def endpoint_status():
    o_found = F.col("o_lon").isNotNull() & F.col("o_lat").isNotNull()
    d_found = F.col("d_lon").isNotNull() & F.col("d_lat").isNotNull()
    return (
        F.when(F.col("is_blank"), F.lit("blank_input"))
        .when(~o_found, F.lit("origin_not_found"))
        .when(~d_found, F.lit("destination_not_found"))
        .otherwise(F.lit("resolved"))
    )


def resolve_trip_endpoints(trips: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """The geocoding stage: is_blank, both end points and a resolution status per trip."""
    ends = resolve_endpoints(trips, extract_places(geocode_responses))
    return ends.select("trip_id", "is_blank", "o_lon", "o_lat", "d_lon", "d_lat", endpoint_status().alias("status"))


def write_trip_endpoints(trips: DataFrame, geocode_responses: DataFrame, out_dir: str) -> None:
    """Write the endpoint table of the geocoding stage."""
    resolve_trip_endpoints(trips, geocode_responses).write.mode("overwrite").parquet(out_dir)


def has_all_coordinates():
    return F.col("o_lon").isNotNull() & F.col("o_lat").isNotNull() & F.col("d_lon").isNotNull() & F.col("d_lat").isNotNull()


def attach_routes(endpoints: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips with all four coordinates, matched to the route reply for their directed request.

    routes: one row per request key (extract_routes, or decoded_routes with v).
    Unmatched trips get status 'no_route'.
    """
    resolved = endpoints.filter(has_all_coordinates())
    joined = resolved.join(routes.withColumn("matched", F.lit(True)), list(REQUEST_KEY), "left")
    return joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False))).withColumn(
        "status", F.coalesce(F.col("status"), F.lit("no_route"))
    )


def path_length(vertices: str = "v") -> Column:
    """Projected length of an ordered vertex array, summed in order; null below two vertices."""
    v = F.col(vertices)

    def segment(i):
        a, b = F.get(v, i), F.get(v, i + 1)
        return F.hypot(mercator_x(b["lon"]) - mercator_x(a["lon"]), mercator_y(b["lat"]) - mercator_y(a["lat"]))

    return F.when(F.size(v) >= 2, F.aggregate(F.sequence(F.lit(0), F.size(v) - 2), F.lit(0.0), lambda acc, i: acc + segment(i)))


def stored_routes(route_responses: DataFrame) -> DataFrame:
    """One row per routing request: route_status, route_details, the decoded path v and its n_vertices."""
    return with_vertices(extract_routes(route_responses)).select(
        *REQUEST_KEY,
        F.col("status").alias("route_status"),
        F.col("details").alias("route_details"),
        "v",
        F.size("v").alias("n_vertices"),
    )


def trip_outcomes(trips: DataFrame, geocode_responses: DataFrame, routes: DataFrame) -> DataFrame:
    """Every trip with its request, end points and final status, error and details.

    routes comes from stored_routes. Only the number of a path's vertices is read of it; further columns
    but the path travel on to the trips.
    """
    ends = resolve_endpoints(trips, extract_places(geocode_responses))
    routes = routes.drop("v")
    # Trips missing a coordinate have a null key and simply find no route.
    # One route row per request: a request shared by many trips is a plain
    # lookup that adaptive execution splits when its partition grows large.
    full = ends.join(routes, list(REQUEST_KEY), "left").withColumn(
        "route_status", F.coalesce(F.col("route_status"), F.lit("no_route"))
    )
    stage = endpoint_status()
    route_status = F.col("route_status")
    bad_geometry = F.coalesce(F.col("n_vertices"), F.lit(0)) < 2
    status = (
        F.when(stage != "resolved", stage)
        .when(route_status != "ok", route_status)
        .when(bad_geometry, F.lit("routing_failed"))
        .otherwise(F.lit("ok"))
    )
    error = (
        F.when(stage == "blank_input", F.lit(BLANK_ERROR))
        .when(stage == "origin_not_found", F.concat(F.lit(NOT_FOUND_ERROR), F.col("origin")))
        .when(stage == "destination_not_found", F.concat(F.lit(NOT_FOUND_ERROR), F.col("destination")))
        .when(route_status == "no_route", F.lit(NO_ROUTE_ERROR))
        .when(route_status != "ok", F.lit(ROUTING_ERROR))
        .when(bad_geometry, F.lit(ROUTING_ERROR))
    )
    details = (
        F.when(stage != "resolved", F.lit(None).cast("string"))
        .when(route_status != "ok", F.col("route_details"))
        .when(bad_geometry, F.lit("invalid route reply"))
    )
    return full.select(
        *TRIP_COLUMNS, "o_lon", "o_lat", "d_lon", "d_lat", "is_blank",
        *[c for c in routes.columns if c not in (*REQUEST_KEY, "route_status", "route_details", "n_vertices")],
        status.alias("status"), error.alias("error"), details.alias("details"),
    )


def trip_status(trips: DataFrame, geocode_responses: DataFrame, route_responses: DataFrame) -> DataFrame:
    """One row per trip: status, error and details; the first failing stage wins."""
    outcomes = trip_outcomes(trips, geocode_responses, stored_routes(route_responses))
    return outcomes.select("trip_id", "status", "error", "details")


def trip_status_counts(status: DataFrame) -> DataFrame:
    return status.groupBy("status").agg(F.count("*").alias("trips"))


def needed_addresses(trips: DataFrame) -> DataFrame:
    """(trip_id, address) for each different address of every trip that is not blank."""
    rows = trips.select("trip_id", "origin", "destination").dropDuplicates(["trip_id"])
    usable = rows.filter(~(is_blank(F.col("origin")) | is_blank(F.col("destination"))))
    return usable.select("trip_id", F.explode(F.array_distinct(F.array("origin", "destination"))).alias("address"))


def geocode_failures(trips: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """Needed addresses the stored replies cannot place, with the reason and the trips they block."""
    places = extract_places(geocode_responses).select("address", "found")
    # Counted before the join, a popular address is one row there.
    needed = needed_addresses(trips).groupBy("address").agg(F.count("*").alias("trips"))
    failed = needed.join(places, "address", "left").filter(~F.coalesce(F.col("found"), F.lit(False)))
    reason = F.when(F.col("found").isNull(), F.lit("no_reply")).otherwise(F.lit("not_found"))
    return failed.select("address", reason.alias("reason"), "trips")


def pending_route_requests(trips: DataFrame, geocode_responses: DataFrame, route_responses: DataFrame) -> DataFrame:
    """Routing requests of resolved trips that no stored reply answers, with the trips waiting on each."""
    ends = resolve_endpoints(trips, extract_places(geocode_responses))
    resolved = ends.filter(~F.col("is_blank") & has_all_coordinates())
    answered = route_responses.select(*REQUEST_KEY).distinct()
    waiting = resolved.groupBy(*REQUEST_KEY).agg(F.count("*").alias("trips"))
    return waiting.join(answered, list(REQUEST_KEY), "left_anti")
