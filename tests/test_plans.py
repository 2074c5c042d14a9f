"""Plan shape: no cartesian products or nested-loop joins, no row-at-a-time
Python UDFs, and filters and column pruning reach the Parquet scans."""

import pytest

from strandline.plans import record_jobs, region_jobs, shard_jobs

JOBS = [
    region_jobs.region_load,
    region_jobs.route_pairs,
    region_jobs.read_stats,
    record_jobs.covered_intervals,
    record_jobs.mark_duplicates,
    record_jobs.count_features,
    record_jobs.intersect_targets,
    shard_jobs.best_variants,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_row_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_scan_pruned_and_filtered(spark, sf001):
    plan = _plan(record_jobs.drop_unmapped(spark, sf001).select("name"))
    assert "PushedFilters: [IsNotNull(flag)]" in plan
    assert "ReadSchema: struct<name:string,flag:int>" in plan
