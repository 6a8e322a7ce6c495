"""Values and shapes at the edges: deep hierarchies, tiny and huge readings, open supplies, fetches without rows."""

import datetime as dt

import pytest

from gridkeep.operators import incremental, weather

UTC = dt.timezone.utc


def test_open_supplies_are_valid(spark):
    rows = [("open", "2021/01/01", None), ("empty", "2021/01/01", ""), ("bad", "x", None), ("closed", "2021/01/01", "soon")]
    supplies = spark.createDataFrame(rows, "cups string, validDateFrom string, validDateTo string")
    assert {r.cups for r in incremental.valid_supplies(supplies).collect()} == {"open", "empty"}


def test_weather_cursor_stays_without_new_rows(spark):
    time = dt.datetime(2023, 5, 1)
    grid = spark.createDataFrame([("41.0~2.0",)], "station_id string")
    previous = spark.createDataFrame([("41.0~2.0", time, time)], "station_id string, date_ini timestamp, date_end timestamp")
    nothing = spark.createDataFrame([], "latitude string, longitude string, ts timestamp")
    found = weather.station_cursors(grid, nothing, dt.datetime(2023, 12, 20, tzinfo=UTC), previous).collect()
    assert [(r.date_ini, r.date_end) for r in found] == [(time, time)]
