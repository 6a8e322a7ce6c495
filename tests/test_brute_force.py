"""Queries without a SQL statement, checked against brute force, exact round trips or their error bounds."""

import math
import re

from pyspark.sql import functions as F

from gridkeep.jobs import metering, polling
from gridkeep.operators import polling as pl
from gridkeep.tables import read_table


def test_poll_log_round_trip(spark, sf_dir):
    logs = read_table(spark, sf_dir, "poll_logs")
    rebuilt = polling.poll_log(spark, sf_dir).drop("visit_id")
    assert sorted(map(str, rebuilt.collect())) == sorted(map(str, logs.distinct().collect()))


def test_poll_readings_brute_force(spark, sf_dir):
    reads = {(r.visit_id, r.point_no): r for r in read_table(spark, sf_dir, "poll_outcomes").collect() if r.point_no >= 0 and r.successful}
    expected = sorted((f"{r.building_id}~{r.device_name}~{int(r.date.timestamp())}", r.value, r.device_type, r.device_id) for r in reads.values())
    found = polling.poll_readings(spark, sf_dir).collect()
    assert sorted((r.row_key, r.value, r.type, r.object_id) for r in found) == expected


def test_failed_visits_have_empty_outcome_lists(spark, sf_dir):
    out = pl.poll_log(pl.outcomes_from_logs(read_table(spark, sf_dir, "poll_logs")))
    assert out.where("NOT successful AND size(devices_logs) > 0").count() == 0


def test_series_status_stamps_every_series(spark, sf_dir):
    st = metering.series_status(spark, sf_dir)
    cursors = read_table(spark, sf_dir, "cursors")
    assert st.count() == cursors.select("device").distinct().count() * 3
    assert st.where(F.col("updated") != F.lit(metering.NOW)).count() == 0
    assert st.where("(date_to IS NULL) <> (error_data IS NOT NULL)").count() == 0

    latest = {}
    for r in read_table(spark, sf_dir, "site_records").orderBy("imported_at").collect():
        latest[r.kind, r.id] = r
    errors = {r.device: r.error_log for r in st.collect()}
    for device, error in errors.items():
        supply = latest.get(("supply", device))
        login = latest.get(("login", supply.username)) if supply else None
        assert error == (login.error if login else None)
    assert any(errors.values())
