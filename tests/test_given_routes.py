import pytest

from crashscope.operators import corridor_sql as sql
from crashscope.plans import jobs
from tests.compare import assert_same, table_folder

CASES = {
    "route_segments": (jobs.route_segments, sql.ROUTE_SEGMENTS),
    "route_corridors": (jobs.route_corridors, sql.ROUTE_CORRIDORS),
    "route_length": (jobs.route_length, sql.ROUTE_LENGTH),
    "route_paths": (jobs.route_paths, sql.ROUTE_PATHS),
    "corridor_candidates": (jobs.corridor_candidates, sql.CORRIDOR_CANDIDATES),
    "corridor_join": (jobs.corridor_join, sql.CORRIDOR_JOIN),
    "corridor_crashes": (jobs.corridor_crashes, sql.CORRIDOR_CRASHES),
    "ordered_hits": (jobs.ordered_hits, sql.ORDERED_HITS),
    "corridor_counts": (jobs.corridor_counts, sql.CORRIDOR_COUNTS),
    "corridor_factor_counts": (jobs.corridor_factor_counts, sql.CORRIDOR_FACTOR_COUNTS),
    "dominant_factor": (jobs.dominant_factor, sql.DOMINANT_FACTOR),
    "hits_by_buffer_width": (jobs.hits_by_buffer_width, sql.HITS_BY_BUFFER_WIDTH),
    "corridor_marker_table": (jobs.corridor_marker_table, sql.CORRIDOR_MARKER_TABLE),
    "given_route_check": (jobs.given_route_check, sql.GIVEN_ROUTE_CHECK),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    data_dir = table_folder(data_root, folder)
    job, query = CASES[name]
    assert_same(job(spark, data_dir), data_dir, query)


def test_polygon_buffer_stays_within_the_edge_band(spark, sf001):
    from pyspark.sql import functions as F

    from crashscope.operators.corridor import corridor_hits, crash_points
    from crashscope.plans import given_routes
    from crashscope.sources import tables as src

    rv, trips, crashes = src.read_route_vertices(spark, sf001), src.read_trips(spark, sf001), src.read_crashes(spark, sf001)
    poly = jobs.corridor_join_buffer_polygon(spark, sf001)
    segments = given_routes.radius_segments(rv, trips)
    # Distances up to the radius, with each trip's radius.
    measured = corridor_hits(crash_points(crashes), segments, ["trip_id"], with_distance=True).join(
        given_routes.trip_radius(trips), "trip_id"
    )
    deep = measured.filter(F.col("distance") < 0.998 * F.col("buffer_m")).select("trip_id", "crash_id")
    assert deep.exceptAll(poly).count() == 0
    assert poly.exceptAll(measured.select("trip_id", "crash_id")).count() == 0
    assert poly.count() > 0
