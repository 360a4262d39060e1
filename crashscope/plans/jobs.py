"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Explore jobs take the view as keyword arguments (state, None for the national
view; years; factors) with the explore page's defaults: Alabama, 2016 to 2024,
no factor filter. Every job returns a lazy DataFrame; the jobs that publish
tables have a separate writer in crashscope.plans.publish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators import filters as flt
from crashscope.operators import greedy_clusters, hotspots, known_addresses, layers, missing_states, quality, replies, summaries, trips
from crashscope.operators import geometry
from crashscope.operators.corridor import project_mercator as project_points
from crashscope.operators.filters import DEFAULT_STATE, FIRST_YEAR, LAST_YEAR, View
from crashscope.plans import explore as exp
from crashscope.plans import caches, given_routes, publish as pub, route_check as rc
from crashscope.sources import tables as src

Years = tuple[int, int]
ALL_YEARS: Years = (FIRST_YEAR, LAST_YEAR)


def _view(state, years, factors) -> View:
    return View(state=state, years=tuple(years), factors=tuple(factors))


# ---- explore -------------------------------------------------------------


def filter_years(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    rows = flt.filter_years(src.read_crashes(spark, data_dir), lo, hi)
    return flt.distinct_crashes(
        rows, "STATENAME", "YEAR", "LATITUDE", "LONGITUDE", "factor_label", "factor_color", "narrative"
    )


def filter_factors(spark: SparkSession, data_dir: str, labels: Sequence[str] = ()) -> DataFrame:
    rows = flt.filter_factors(src.read_crashes(spark, data_dir), labels)
    return flt.distinct_crashes(rows, "factor_label", "factor_color", "STATENAME", "YEAR")


def filter_state(spark: SparkSession, data_dir: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    rows = flt.filter_state(src.read_crashes(spark, data_dir), state)
    return flt.distinct_crashes(rows, "STATENAME", "YEAR", "LATITUDE", "LONGITUDE")


def point_coordinates(spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=()) -> DataFrame:
    return flt.point_coordinates(src.read_crashes(spark, data_dir), _view(state, years, factors))


def normalize_age(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = flt.distinct_crashes(src.read_crashes(spark, data_dir), "ped_age")
    return rows.select("crash_id", flt.normalize_age(rows["ped_age"]).alias("ped_age"))


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.distinct_states(src.read_crashes(spark, data_dir))


def distinct_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.distinct_factors(src.read_crashes(spark, data_dir))


def view_count(spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=()) -> DataFrame:
    return summaries.view_count(src.read_crashes(spark, data_dir), _view(state, years, factors))


def view_center(spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=()) -> DataFrame:
    return summaries.view_center(src.read_crashes(spark, data_dir), _view(state, years, factors))


def detail_level(spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=()) -> DataFrame:
    return summaries.detail_level(src.read_crashes(spark, data_dir), _view(state, years, factors))


def factor_counts(spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=()) -> DataFrame:
    return summaries.factor_counts(src.read_crashes(spark, data_dir), _view(state, years, factors))


def top_factors(spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=(), k: int = summaries.TOP_K) -> DataFrame:
    return summaries.top_factors(src.read_crashes(spark, data_dir), _view(state, years, factors), k)


def factor_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.factor_families(src.read_crashes(spark, data_dir))


def marker_table(spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=(), escape: bool = True) -> DataFrame:
    return layers.marker_table(src.read_crashes(spark, data_dir), _view(state, years, factors), escape)


def cluster_points(spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=(), zooms=tuple(range(19))) -> DataFrame:
    return layers.cluster_points(src.read_crashes(spark, data_dir), _view(state, years, factors), zooms)


def greedy_marker_clusters(spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=()) -> DataFrame:
    return greedy_clusters.greedy_marker_clusters(src.read_crashes(spark, data_dir), _view(state, years, factors))


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where at least three pedestrians died within 200 projected metres, with their leading factor."""
    return hotspots.crash_hotspots(src.read_crashes(spark, data_dir))


def state_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.state_year_counts(src.read_crashes(spark, data_dir))


def factor_counts_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.factor_counts_by_state_year(src.read_crashes(spark, data_dir))


# ---- supplied routes -----------------------------------------------------


def project_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_points(src.read_crashes(spark, data_dir))


def route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.route_paths(src.read_route_vertices(spark, data_dir))


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.route_segments(src.read_route_vertices(spark, data_dir))


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = geometry.route_segments(src.read_route_vertices(spark, data_dir))
    corridors = geometry.route_corridors(segments, src.read_trips(spark, data_dir))
    return corridors


def route_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.route_length(geometry.route_segments(src.read_route_vertices(spark, data_dir)))


def _given(spark, data_dir):
    return (
        src.read_route_vertices(spark, data_dir),
        src.read_trips(spark, data_dir),
        src.read_crashes(spark, data_dir),
    )


def corridor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.corridor_candidates(*_given(spark, data_dir))


def corridor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.corridor_join(*_given(spark, data_dir))


def corridor_join_buffer_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.corridor_join_buffer_polygon(*_given(spark, data_dir))


def corridor_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.corridor_crashes(*_given(spark, data_dir))


def ordered_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.ordered_hits(given_routes.corridor_join(*_given(spark, data_dir))).select("trip_id", "pos", "crash_id")


def corridor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.corridor_counts(*_given(spark, data_dir))


def corridor_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.corridor_factor_counts(*_given(spark, data_dir))


def dominant_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.dominant_factor(*_given(spark, data_dir))


def corridor_marker_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.corridor_marker_table(*_given(spark, data_dir))


def hits_by_buffer_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return given_routes.hits_by_buffer_width(src.read_route_vertices(spark, data_dir), src.read_crashes(spark, data_dir))


def given_route_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One summary row per supplied route; with out_dir, the summary and the hits are written there."""
    if not out_dir:
        return given_routes.given_route_check(*_given(spark, data_dir))
    given_routes.write_given_route_check(*_given(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/summary")


# ---- trips and stored replies --------------------------------------------


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.validate_trips(src.read_trips(spark, data_dir))


def extract_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.extract_places(src.read_geocode_responses(spark, data_dir)).drop("fetched_at")


def geocode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.geocode_trips(src.read_trips(spark, data_dir), src.read_geocode_responses(spark, data_dir))


def resolve_trip_endpoints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both end points of every trip; with out_dir, the table is written there."""
    inputs = src.read_trips(spark, data_dir), src.read_geocode_responses(spark, data_dir)
    if not out_dir:
        return trips.resolve_trip_endpoints(*inputs)
    trips.write_trip_endpoints(*inputs, out_dir)
    return spark.read.parquet(out_dir)


def extract_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.extract_routes(src.read_route_responses(spark, data_dir)).drop("fetched_at")


def decode_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.decode_routes(replies.extract_routes(src.read_route_responses(spark, data_dir)))


def attach_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    ends = trips.resolve_endpoints(
        src.read_trips(spark, data_dir), replies.extract_places(src.read_geocode_responses(spark, data_dir))
    )
    routes = replies.extract_routes(src.read_route_responses(spark, data_dir)).drop("fetched_at")
    return trips.attach_routes(ends, routes).select("trip_id", "matched", "status", "details", "geometry")


def _replies(spark, data_dir):
    return (
        src.read_trips(spark, data_dir),
        src.read_geocode_responses(spark, data_dir),
        src.read_route_responses(spark, data_dir),
    )


def trip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_status(*_replies(spark, data_dir))


def trip_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_status_counts(trips.trip_status(*_replies(spark, data_dir)))


# ---- route check -----------------------------------------------------------


def _route_inputs(spark, data_dir):
    return (src.read_crashes(spark, data_dir), *_replies(spark, data_dir))


def route_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One summary row per trip; with out_dir, the summary, hits and paths are written there."""
    inputs = _route_inputs(spark, data_dir)
    if not out_dir:
        return rc.route_check(*inputs)
    rc.write_route_check(rc.route_check_tables(*inputs), inputs[0], out_dir)
    return spark.read.parquet(f"{out_dir}/summary")


def route_danger_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deaths by trip and kilometre; with out_dir, written there with the hits of each trip in travel order."""
    checked = rc.route_check_tables(*_route_inputs(spark, data_dir), positions=True)
    if not out_dir:
        return rc.danger_profile(checked)
    rc.write_danger_profile(checked, out_dir)
    return spark.read.parquet(f"{out_dir}/profile")


def route_check_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.route_check_hits(*_route_inputs(spark, data_dir))


def route_check_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.route_check_factor_counts(*_route_inputs(spark, data_dir))


def route_check_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.route_check_markers(*_route_inputs(spark, data_dir))


def route_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.route_hotspots(*_route_inputs(spark, data_dir))


def route_risk_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.route_risk_by_profile(*_route_inputs(spark, data_dir))


def route_check_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.route_check_paths(*_replies(spark, data_dir))


# ---- explore pages and precomputed site tables ----------------------------


def explore_view(
    spark, data_dir, state=DEFAULT_STATE, years: Years = ALL_YEARS, factors=(), out_dir: str | None = None
) -> DataFrame:
    """The summary of a view; with out_dir, its top factors, map layer and legend are written there too."""
    view = exp.explore(src.read_crashes(spark, data_dir), _view(state, years, factors))
    if out_dir:
        exp.write_explore(view, out_dir)
    return view.summary


def state_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.state_summaries(src.read_crashes(spark, data_dir))


def top_factors_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.top_factors_by_state(src.read_crashes(spark, data_dir))


def top_factors_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.top_factors_all_views(src.read_crashes(spark, data_dir))


def factor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors whose share of deaths is rising or falling, by state and nationwide."""
    return exp.factor_trends(src.read_crashes(spark, data_dir))


def view_summaries_all_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.view_summaries_all_ranges(src.read_crashes(spark, data_dir))


def clusters_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.clusters_by_state(src.read_crashes(spark, data_dir))


def publish_map_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The map layer of every view; with out_dir, published there whole, so an emptied view loses its old layer."""
    found = exp.map_layers(src.read_crashes(spark, data_dir))
    return _published(found, out_dir, ["view"])


def publish_map_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every crash in its map tile; with out_dir, published there with an index of the tiles.

    There is one folder per zoom, and files are sorted by tile, so reading one tile skips all else. The index
    (read_published with beside="index") has each tile's number of crashes.
    """
    found = exp.map_tiles(src.read_crashes(spark, data_dir))
    if not out_dir:
        return found
    tile = ["zoom", "tile_x", "tile_y"]
    ordered = found.repartitionByRange(*tile).sortWithinPartitions(*tile, "crash_id")
    return _published(ordered, out_dir, ["zoom"], index=lambda tiles: tiles.groupBy(*tile).agg(F.count("*").alias("crashes")))


def _published(table: DataFrame, out_dir: str | None, folders: list[str], **beside) -> DataFrame:
    if not out_dir:
        return table
    pub.publish(table, out_dir, partition_by=folders, **beside)
    return pub.read_published(table.sparkSession, out_dir).select(*table.columns)


# ---- data quality, publishing and re-fetch backlogs -------------------------


def crash_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.crash_quality_report(src.read_table(spark, data_dir, src.CRASHES))


def load_crash_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned crash table; with out_dir, published there for the other jobs to read."""
    snapshot = src.read_table(spark, data_dir, src.CRASHES)
    if not out_dir:
        return pub.clean_crash_snapshot(snapshot)
    pub.publish_crash_snapshot(snapshot, out_dir)
    return pub.read_crash_table(spark, out_dir)


def fill_missing_states(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The state of the nearest crash for each crash without one; with out_dir, the whole table with them filled in is written there."""
    crashes = src.read_crashes(spark, data_dir)
    if out_dir:
        missing_states.with_filled_states(crashes).write.mode("overwrite").parquet(out_dir)
    return missing_states.fill_missing_states(crashes)


def nearest_known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A located neighbour on the same street for every address that blocks a trip."""
    return known_addresses.nearest_known_addresses(src.read_trips(spark, data_dir), src.read_geocode_responses(spark, data_dir))


def geocode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.geocode_failures(src.read_trips(spark, data_dir), src.read_geocode_responses(spark, data_dir))


def pending_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.pending_route_requests(*_replies(spark, data_dir))


def ingest_route_replies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The usable vertex table; with out_dir, it and the quarantine of failed replies are written there."""
    stored = src.read_route_responses(spark, data_dir)
    if not out_dir:
        return replies.route_reply_split(stored)[0]
    replies.write_route_replies(stored, out_dir)
    return spark.read.parquet(f"{out_dir}/route_vertices")


# ---- reply caches -----------------------------------------------------------


def merge_geocode_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored geocoder replies month by month into a cache, then read it."""
    root = caches.work_root(spark, "geocode_cache")
    for batch in caches.monthly_batches(src.read_geocode_responses(spark, data_dir)):
        caches.merge_geocode_batch(batch, root)
    return caches.read_geocode_cache(spark, root)


def merge_route_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored router replies month by month into a cache, then read it."""
    root = caches.work_root(spark, "route_cache")
    for batch in caches.monthly_batches(src.read_route_responses(spark, data_dir)):
        caches.merge_route_batch(batch, root)
    return caches.read_route_cache(spark, root)


def compact_reply_caches(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """The stored replies without those that a later one replaces.

    With cache_dir, the caches kept in its folders geocode and route are compacted too, so that reading
    them no longer scans all merges.
    """
    if cache_dir:
        caches.compact_geocode_cache(spark, f"{cache_dir}/geocode")
        caches.compact_route_cache(spark, f"{cache_dir}/route")
    return caches.compact_replies(src.read_geocode_responses(spark, data_dir), src.read_route_responses(spark, data_dir))


# ---- streaming ----------------------------------------------------------------


def route_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the trips table as a stream until it is drained, then read the answers."""
    from crashscope.streaming import route_check_stream as stream

    root = caches.work_root(spark, "route_check_stream")
    table = src.table_path(data_dir, src.TRIPS)
    files = spark.read.parquet(table).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{src.TRIPS}.parquet"):
        # A single-file table: watch its folder for that file name.
        trips_stream = stream.trip_stream(spark, data_dir, file_pattern=f"{src.TRIPS}.parquet")
    else:
        trips_stream = stream.trip_stream(spark, table)
    query = stream.start_route_check_stream(
        trips_stream,
        src.read_crashes(spark, data_dir),
        src.read_geocode_responses(spark, data_dir),
        src.read_route_responses(spark, data_dir),
        out_dir=f"{root}/out",
        checkpoint_dir=f"{root}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return stream.read_answers(spark, f"{root}/out")
