"""Streams over small made-up files: restart and replay converge to the batch result."""

import datetime as dt

from gridkeep.operators import store
from gridkeep.streaming import common, progress, store_raw
from gridkeep.streaming.common import read_json_stream, read_parquet_stream
from gridkeep.tables import SCHEMAS


def _metering(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["metering"])


def test_series_progress_survives_restart_and_late_rows(spark, tmp_path):
    t = dt.datetime(2023, 1, 1)
    landing, state, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _metering(spark, [("d", "hourly", t, 1.0, "r1", t)]).write.parquet(landing, mode="append")
    progress.series_progress_stream(read_parquet_stream(spark, landing, SCHEMAS["metering"]), state, ckpt)
    late = t - dt.timedelta(days=30)
    _metering(spark, [("d", "hourly", late, 2.0, "r2", t), ("d", "hourly", t, 1.0, "r3", t + dt.timedelta(hours=1))]).write.parquet(
        landing, mode="append"
    )
    progress.series_progress_stream(read_parquet_stream(spark, landing, SCHEMAS["metering"]), state, ckpt)
    row = progress.series_progress(spark, state).collect()[0]
    assert (row.first, row.last, row.rows, row.last_fetch) == (late, t, 3, t + dt.timedelta(hours=1))


def test_progress_is_the_same_however_often_it_is_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "SPAN", 2)
    t, landing, root, ckpt = dt.datetime(2023, 1, 1), str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    seen = []
    for i in range(7):
        at = t + dt.timedelta(days=(-1) ** i * i)  # half of the batches are late
        rows = [("d", "hourly", at, 1.0, f"r{i}", t), (f"d{i % 2}", "daily", at, None, f"r{i}", at)]
        seen += rows
        _metering(spark, rows).coalesce(1).write.parquet(landing, mode="append")
        progress.series_progress_stream(read_parquet_stream(spark, landing, SCHEMAS["metering"]), root, ckpt)
        want = []
        for series in {r[:2] for r in seen}:
            own = [r for r in seen if r[:2] == series]
            want.append((*series, min(r[2] for r in own), max(r[2] for r in own), len(own), max(r[5] for r in own)))
        assert sorted(map(tuple, progress.series_progress(spark, root).collect())) == sorted(want)
    folded = store.read_current(spark, f"{root}/_folded")
    assert {r.upto_batch for r in folded.collect()} == {5}
    # A batch that is handled again after a stop folds and writes nothing new.
    progress.PROGRESS.fold(spark, root, 6)
    assert store.current_version(spark, f"{root}/_folded") == 3
    later = common.read_batches(spark, root, progress.PROGRESS.schema, after=5)
    assert {f.split("/span=")[1][0] for f in later.inputFiles()} == {"3"}


def test_store_raw_converges_under_repeats_and_disorder(spark, tmp_path):
    t = dt.datetime(2023, 1, 1)
    def rec(v, f):
        return {"cups": "c", "datetime": t, "consumptionKWh": v, "obtainMethod": "Real", "data_type": "data_1h",
                "run_id": f"r{f}", "fetched_at": t + dt.timedelta(days=f)}
    envelopes = [
        {"run_id": "r2", "cups": "c", "data_type": "data_1h", "message_part": "1/1", "n_records": 1, "row_keys": ["c~1"], "data": [rec(5.0, 2)]},
        {"run_id": "r1", "cups": "c", "data_type": "data_1h", "message_part": "1/1", "n_records": 1, "row_keys": ["c~1"], "data": [rec(1.0, 1)]},
    ]
    landing, deltas, ckpt = str(tmp_path / "env"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    schema = store_raw.ENVELOPE_SCHEMA
    for batch in (envelopes, envelopes[1:]):
        spark.createDataFrame(batch, schema).write.json(landing, mode="append")
        store_raw.store_stream(read_json_stream(spark, landing, schema), deltas, ckpt)
    rows = store_raw.stored(spark, deltas).collect()
    assert [(r.row_key, r.consumptionKWh) for r in rows] == [(f"c~{int(t.replace(tzinfo=dt.timezone.utc).timestamp())}", 5.0)]


def test_replayed_batch_adds_nothing(spark, tmp_path):
    from gridkeep.streaming.common import read_batches, write_batch_once

    root = str(tmp_path / "sink")
    first = spark.createDataFrame([("a", 1)], "`k` STRING, `n` INT")
    write_batch_once(first, root, 0)
    write_batch_once(spark.createDataFrame([("a", 1), ("b", 2)], "`k` STRING, `n` INT"), root, 0)
    write_batch_once(spark.createDataFrame([("c", 3)], "`k` STRING, `n` INT"), root, 1)
    rows = sorted(tuple(r) for r in read_batches(spark, root, "`k` STRING, `n` INT").collect())
    assert rows == [("a", 1, 0), ("c", 3, 1)]


def test_compaction_keeps_the_stored_table(spark, tmp_path):
    t = dt.datetime(2023, 1, 1)
    schema = store_raw.ENVELOPE_SCHEMA

    def envelope(v, day, run):
        rec = {"cups": "c", "datetime": t, "consumptionKWh": v, "obtainMethod": "Real", "data_type": "data_1h",
               "run_id": run, "fetched_at": t + dt.timedelta(days=day)}
        return {"run_id": run, "cups": "c", "data_type": "data_1h", "message_part": "1/1", "n_records": 1,
                "row_keys": ["c~1"], "data": [rec]}

    landing, deltas, ckpt = str(tmp_path / "env"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    spark.createDataFrame([envelope(1.0, 1, "r1")], schema).write.json(landing, mode="append")
    store_raw.store_stream(read_json_stream(spark, landing, schema), deltas, ckpt)
    store_raw.compact(spark, deltas)
    spark.createDataFrame([envelope(7.0, 3, "r3"), envelope(5.0, 2, "r2")], schema).write.json(landing, mode="append")
    store_raw.store_stream(read_json_stream(spark, landing, schema), deltas, ckpt)
    assert [r.consumptionKWh for r in store_raw.stored(spark, deltas).collect()] == [7.0]
    store_raw.compact(spark, deltas)
    assert [r.consumptionKWh for r in store_raw.stored(spark, deltas).collect()] == [7.0]


def test_means_count_a_key_once_and_keep_no_state(spark, tmp_path):
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "means"), tmp_path / "ckpt"
    # Made-up readings; the second file repeats a key of the first and brings a late row.
    for rows in ([("b~d~0", "1.0"), ("b~d~900", "x")], [("b~d~0", "7.0"), ("b~d~60", "4.0")]):
        readings = spark.createDataFrame([(*r, "analogInput", None, 1) for r in rows], SCHEMAS["readings"])
        readings.coalesce(1).write.parquet(landing, mode="append")
        progress.resample_stream(read_parquet_stream(spark, landing, SCHEMAS["readings"]), root, str(ckpt))
    means = progress.resampled(spark, root).selectExpr("unix_seconds(bucket_start)", "n", "mean_value").collect()
    assert sorted(map(tuple, means)) == [(0, 2, 2.5), (900, 0, None)]
    assert (ckpt / "offsets").exists() and not (ckpt / "state").exists()
