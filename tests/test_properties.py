"""Properties of the collection rules and stores, over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridkeep.operators import incremental as inc
from gridkeep.operators import store

D = dt.date


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    start=st.dates(min_value=D(2018, 1, 1), max_value=D(2023, 6, 1)),
    length=st.integers(min_value=0, max_value=900),
    finished=st.booleans(),
)
def test_chunks_are_adjacent_disjoint_and_cover_the_range(spark, start, length, finished):
    end = start + dt.timedelta(days=length)
    v = spark.createDataFrame([("x", start, end, finished)], "`cups` STRING, `date_ini` DATE, `date_end` DATE, `finished` BOOLEAN")
    for t in ("data_1h", "data_15m", "max_power"):
        rows = inc.plan_chunks(v, (t,)).orderBy("seq").collect()
        if start >= end:
            assert rows == []
            continue
        assert rows[0].date_ini_block == start
        for a, b in zip(rows, rows[1:]):
            assert b.date_ini_block == a.date_end_block + dt.timedelta(days=1)
        for r in rows:
            assert r.date_ini_block < end and r.date_ini_block <= r.date_end_block
            if finished:
                assert r.date_end_block <= end
        assert rows[-1].date_end_block + dt.timedelta(days=1) >= end


LEDGER = ("`cups` STRING, `data_type` STRING, `chunk_key` STRING, `date_ini_block` DATE, `date_end_block` DATE, "
          "`values` INT, `total` INT, `retries` INT, `planned_run` BIGINT")


def test_merge_ledger_is_idempotent(spark):
    supplies = spark.createDataFrame(
        [("a", "1", 1, "2021/01/01", None, "n", None), ("b", "1", 1, "2022/03/31", "2022/11/02", "n", None)],
        "`cups` STRING, `distributorCode` STRING, `pointType` INT, `validDateFrom` STRING, `validDateTo` STRING, `nif` STRING, `address` STRING",
    )
    planned = inc.plan_chunks(inc.supply_validity(supplies, D(2023, 12, 20)))
    empty = spark.createDataFrame([], LEDGER)
    once = inc.merge_ledger(empty, planned).drop("is_new")
    twice = inc.merge_ledger(once, planned)
    assert twice.where("is_new").count() == 0
    assert twice.count() == once.count() == planned.count()


def test_upsert_state_is_idempotent_and_keeps_untouched(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2)], "`k` STRING, `v` INT")
    new = spark.createDataFrame([("b", 20), ("c", 30)], "`k` STRING, `v` INT")
    once = store.upsert_state(old, new, ["k"])
    twice = store.upsert_state(once, new, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("a", 1), ("b", 20), ("c", 30)]


def test_snapshot_replace_ignores_empty_input(spark, tmp_path):
    root = str(tmp_path / "coll")
    df = spark.createDataFrame([("g1", "x")], "`publicId` STRING, `d` STRING")
    assert store.replace_snapshot(df, root, "publicId")
    assert not store.replace_snapshot(df.limit(0), root, "publicId")
    assert [tuple(r) for r in store.read_current(spark, root).collect()] == [("g1", "x")]


def test_cells_round_trip(spark):
    df = spark.createDataFrame([("k1", "a", None), ("k2", None, "y")], "`id0` STRING, `x` STRING, `y` STRING")
    cells = store.records_to_cells(df, "id0").withColumn("column", F.concat_ws(":", "family", "qualifier")).where(
        F.col("value").isNotNull()
    )
    back = store.cells_to_records(cells, ["x", "y"])
    assert sorted(map(tuple, back.collect())) == [("k1", "a", None), ("k2", None, "y")]


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_unpacking_envelopes_gives_back_the_records(spark, sf_dir):
    from gridkeep.operators.envelopes import consumption_envelopes
    from gridkeep.streaming.store_raw import unpack
    from gridkeep.tables import read_table

    landed = read_table(spark, sf_dir, "consumption")
    env = consumption_envelopes(landed, "ns")
    assert env.where("n_records > 1000 OR n_records < 1").count() == 0
    assert _rows(unpack(env).select(*landed.columns)) == _rows(landed)
    keys = env.selectExpr("explode(row_keys) AS k").count()
    assert keys == landed.count()
