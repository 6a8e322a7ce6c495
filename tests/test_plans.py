"""Plan shape: filters and column pruning reach the scan, and the hot paths stay on the JVM."""

import pytest

from gridkeep.jobs import consumption, metering

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [ consumption.chunk_coverage, consumption.merge_ledger,
     consumption.daily_consumption, metering.advance_cursors, metering.resume_ranges],
)
def test_no_python_in_hot_paths(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [consumption.sort_series, consumption.series_gaps, consumption.assign_batches])
def test_grouped_ordinals_never_funnel_into_one_partition(spark, sf_dir, job):
    assert "SinglePartition" not in _plan(job(spark, sf_dir))
