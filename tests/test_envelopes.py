"""Envelopes over made-up consumption: how the work is spread."""

import datetime as dt

import pytest

from gridkeep.operators import envelopes
from gridkeep.tables import SCHEMAS


@pytest.fixture(scope="module")
def consumption(spark):
    t = dt.datetime(2023, 1, 1)
    rows = [("c", t + dt.timedelta(hours=h), 1.0, "Real", "data_1h", f"r{h % 2}", t) for h in range(2400)]
    return spark.createDataFrame(rows, SCHEMAS["consumption"])


def test_gathered_envelopes_are_not_joined_again(consumption):
    packed = envelopes.consumption_envelopes(consumption, "n")
    assert sorted((r.run_id, r.message_part, r.n_records) for r in packed.collect()) == [
        (run, part, n) for run in ("r0", "r1") for part, n in (("1/2", 1000), ("2/2", 200))
    ]
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("Aggregate")[0]


def test_more_records_give_more_tasks(consumption, monkeypatch):
    monkeypatch.setattr(envelopes, "RECORDS_PER_TASK", 100)
    packed = envelopes.consumption_envelopes(consumption, "n")
    assert packed.rdd.getNumPartitions() == 24
    assert packed.count() == 4
