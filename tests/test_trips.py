import pytest

from crashscope.operators import replies_sql as sql
from crashscope.plans import jobs
from tests.compare import assert_same, table_folder

CASES = {
    "extract_places": (jobs.extract_places, sql.EXTRACT_PLACES),
    "extract_routes": (jobs.extract_routes, sql.EXTRACT_ROUTES),
    "decode_routes": (jobs.decode_routes, sql.DECODE_ROUTES),
    "validate_trips": (jobs.validate_trips, sql.VALIDATE_TRIPS),
    "geocode_trips": (jobs.geocode_trips, sql.GEOCODE_TRIPS),
    "resolve_trip_endpoints": (jobs.resolve_trip_endpoints, sql.RESOLVE_TRIP_ENDPOINTS),
    "attach_routes": (jobs.attach_routes, sql.ATTACH_ROUTES),
    "trip_status": (jobs.trip_status, sql.TRIP_STATUS),
    "trip_status_counts": (jobs.trip_status_counts, sql.TRIP_STATUS_COUNTS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    data_dir = table_folder(data_root, folder)
    job, query = CASES[name]
    assert_same(job(spark, data_dir), data_dir, query)
