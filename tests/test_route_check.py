import pytest

from crashscope.plans import jobs
from crashscope.plans import route_check_sql as sql
from tests.compare import assert_same, table_folder

CASES = {
    "route_check": (jobs.route_check, sql.ROUTE_CHECK),
    "route_check_hits": (jobs.route_check_hits, sql.ROUTE_CHECK_HITS),
    "route_check_factor_counts": (jobs.route_check_factor_counts, sql.ROUTE_CHECK_FACTOR_COUNTS),
    "route_check_markers": (jobs.route_check_markers, sql.ROUTE_CHECK_MARKERS),
    "route_check_paths": (jobs.route_check_paths, sql.ROUTE_CHECK_PATHS),
    "route_hotspots": (jobs.route_hotspots, sql.ROUTE_HOTSPOTS),
    "route_risk_by_profile": (jobs.route_risk_by_profile, sql.ROUTE_RISK_BY_PROFILE),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    data_dir = table_folder(data_root, folder)
    job, query = CASES[name]
    assert_same(job(spark, data_dir), data_dir, query)
