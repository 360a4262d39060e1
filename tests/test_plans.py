"""Plan shape: filters and columns reach the scan, no pair-wise joins, no per-row Python."""

import pytest

from crashscope.plans import jobs

PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")
PER_ROW_PYTHON = ("BatchEvalPython", "ArrowEvalPython")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.corridor_join, jobs.corridor_candidates, jobs.given_route_check, jobs.route_check, jobs.hits_by_buffer_width,
     jobs.top_factors_all_views, jobs.view_summaries_all_ranges, jobs.publish_map_layers, jobs.state_summaries],
)
def test_no_pairwise_join_or_python(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for node in (*PAIRWISE, *PER_ROW_PYTHON):
        assert node not in plan


def test_view_filters_reach_the_scan(spark, sf001):
    plan = physical(jobs.view_count(spark, sf001, state="Texas", years=(2018, 2020)))
    assert "PushedFilters: [IsNotNull(YEAR), IsNotNull(STATENAME), GreaterThanOrEqual(YEAR,2018)" in plan
    assert "ReadSchema: struct<crash_id:bigint,STATENAME:string,YEAR:int>" in plan


def test_corridor_reads_only_coordinates(spark, sf001):
    plan = physical(jobs.corridor_join(spark, sf001))
    assert "ReadSchema: struct<crash_id:bigint,LATITUDE:double,LONGITUDE:double>" in plan
    assert "narrative" not in plan
