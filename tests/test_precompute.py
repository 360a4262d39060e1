import pytest

from crashscope.plans import explore_sql as sql
from crashscope.plans import jobs
from tests.compare import assert_same, table_folder

CASES = {
    "explore_view": (jobs.explore_view, sql.EXPLORE_VIEW),
    "state_summaries": (jobs.state_summaries, sql.STATE_SUMMARIES),
    "top_factors_by_state": (jobs.top_factors_by_state, sql.TOP_FACTORS_BY_STATE),
    "top_factors_all_views": (jobs.top_factors_all_views, sql.TOP_FACTORS_ALL_VIEWS),
    "view_summaries_all_ranges": (jobs.view_summaries_all_ranges, sql.VIEW_SUMMARIES_ALL_RANGES),
    "clusters_by_state": (jobs.clusters_by_state, sql.CLUSTERS_BY_STATE),
    "factor_trends": (jobs.factor_trends, sql.FACTOR_TRENDS),
    "publish_map_layers": (jobs.publish_map_layers, sql.PUBLISH_MAP_LAYERS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    data_dir = table_folder(data_root, folder)
    job, query = CASES[name]
    assert_same(job(spark, data_dir), data_dir, query)
