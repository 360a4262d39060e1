import pytest

from crashscope.operators import explore_sql, replies_sql
from crashscope.plans import jobs
from tests.compare import assert_same, table_folder

CASES = {
    "crash_quality_report": (jobs.crash_quality_report, explore_sql.CRASH_QUALITY_REPORT),
    "load_crash_snapshot": (jobs.load_crash_snapshot, explore_sql.LOAD_CRASH_SNAPSHOT),
    "geocode_failures": (jobs.geocode_failures, replies_sql.GEOCODE_FAILURES),
    "fill_missing_states": (jobs.fill_missing_states, explore_sql.FILL_MISSING_STATES),
    "nearest_known_addresses": (jobs.nearest_known_addresses, replies_sql.NEAREST_KNOWN_ADDRESSES),
    "pending_route_requests": (jobs.pending_route_requests, replies_sql.PENDING_ROUTE_REQUESTS),
    "ingest_route_replies": (jobs.ingest_route_replies, replies_sql.INGEST_ROUTE_REPLIES),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    data_dir = table_folder(data_root, folder)
    job, query = CASES[name]
    assert_same(job(spark, data_dir), data_dir, query)
