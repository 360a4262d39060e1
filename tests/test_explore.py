import pytest

from crashscope.operators import explore_sql as sql
from crashscope.plans import jobs
from tests.compare import assert_same, table_folder

CASES = {
    "view_count": (jobs.view_count, sql.VIEW_COUNT),
    "view_center": (jobs.view_center, sql.VIEW_CENTER),
    "detail_level": (jobs.detail_level, sql.DETAIL_LEVEL),
    "factor_counts": (jobs.factor_counts, sql.FACTOR_COUNTS),
    "top_factors": (jobs.top_factors, sql.TOP_FACTORS),
    "distinct_states": (jobs.distinct_states, sql.DISTINCT_STATES),
    "distinct_factors": (jobs.distinct_factors, sql.DISTINCT_FACTORS),
    "factor_families": (jobs.factor_families, sql.FACTOR_FAMILIES),
    "filter_years": (jobs.filter_years, sql.FILTER_YEARS),
    "filter_factors": (jobs.filter_factors, sql.FILTER_FACTORS),
    "filter_state": (jobs.filter_state, sql.FILTER_STATE),
    "point_coordinates": (jobs.point_coordinates, sql.POINT_COORDINATES),
    "normalize_age": (jobs.normalize_age, sql.NORMALIZE_AGE),
    "state_year_counts": (jobs.state_year_counts, sql.STATE_YEAR_COUNTS),
    "factor_counts_by_state_year": (jobs.factor_counts_by_state_year, sql.FACTOR_COUNTS_BY_STATE_YEAR),
    "marker_table": (jobs.marker_table, sql.MARKER_TABLE),
    "cluster_points": (jobs.cluster_points, sql.CLUSTER_POINTS),
    "project_mercator": (jobs.project_mercator, sql.PROJECT_MERCATOR),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    data_dir = table_folder(data_root, folder)
    job, query = CASES[name]
    assert_same(job(spark, data_dir), data_dir, query)
