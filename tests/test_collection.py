"""Collection runs: journals, login failures, request ranges, weather by month, walks and gaps, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridkeep.functions.text import decimal_text
from gridkeep.jobs import buildings, consumption
from gridkeep.operators import consumption as cons
from gridkeep.operators import incremental as inc
from gridkeep.plans import collection as col
from gridkeep.tables import SCHEMAS, read_table

T, D = dt.datetime, dt.date


def test_fetch_requests_one_status_per_request(spark, sf_dir):
    status = consumption.fetch_requests(spark, sf_dir)
    keys = status.select(*inc.LEDGER_KEYS)
    expected = inc.select_repair_chunks(read_table(spark, sf_dir, "ledger")).select(*inc.LEDGER_KEYS)
    assert keys.exceptAll(expected).count() == expected.exceptAll(keys).count() == 0


def _node(name, label, *links):
    return name, label, f"https://x/org#{name}", None, name, None, None, [{"type": t, "dst": d} for t, d in links]


@pytest.mark.parametrize("per_slice", [1, 3, 4096])
def test_gaps_count_slots_from_the_first_reading(spark, per_slice):
    def stored(name, *minutes):
        return [(name, "data_1h", T(2023, 1, 1) + dt.timedelta(minutes=m)) for m in minutes]

    rows = stored("a", 0, 30, 120) + stored("b", 15, 75, 135) + stored("c", 0, 60, 600, 660, 900) + stored("d", 0, 190)
    found = cons.series_gaps(spark.createDataFrame(rows, "cups string, data_type string, datetime timestamp"), per_slice)
    assert sorted((r.cups, r.gap_start.hour, r.gap_end.hour, r.missing_slots) for r in found.collect()) == [
        ("a", 1, 1, 1), ("c", 2, 9, 8), ("c", 12, 14, 3), ("d", 1, 3, 3)]


def test_decimal_text_has_no_exponent(spark):
    values = [1.0, -0.5, 1e7, -1.25e7, 12345678.9, 1e-4, -1.5e-7, 1.7976931348623157e308, 1e22, None]
    found = [r.text for r in spark.createDataFrame([(v,) for v in values], "v double").select(decimal_text(F.col("v")).alias("text")).collect()]
    assert found[:7] == ["1.0", "-0.5", "10000000.0", "-12500000.0", "12345678.9", "0.0001", "-0.00000015"]
    assert [None if t is None else float(t) for t in found] == values and "E" not in "".join(found[:-1])


def _weather(spark, rows):
    return spark.createDataFrame([("41.1", "2.1", "h", ts, {"temperature": t}, run, at) for ts, t, run, at in rows], SCHEMAS["weather"])


def test_temperatures_follow_later_fetches(spark, tmp_path):
    folders = col.StateFolders(str(tmp_path / "weather"))
    first = [(T(2023, 1, 31, 22), "10", "r1", T(2023, 2, 1)), (T(2023, 1, 31, 23), "20", "r1", T(2023, 2, 1)), (T(2023, 3, 1), "NaN", "r1", T(2023, 3, 2))]
    days = col.refresh_temperatures(spark, _weather(spark, first), folders)
    assert sorted((r.day, r.hours, r.mean_temperature) for r in days.collect()) == [(D(2023, 1, 31), 1, 10.0), (D(2023, 2, 1), 1, 20.0)]
    # The second fetch touches February only, whose first hour lies in January in UTC.
    days = col.refresh_temperatures(spark, _weather(spark, [(T(2023, 2, 1, 5), "30", "r2", T(2023, 2, 2))]), folders)
    assert sorted((r.day, r.hours, r.mean_temperature) for r in days.collect()) == [(D(2023, 1, 31), 1, 10.0), (D(2023, 2, 1), 2, 25.0)]


def test_weather_positions_ask_from_their_cursor(spark, tmp_path):
    nodes = spark.createDataFrame([("s", "WeatherStation", "u", None, None, "41.1", "2.1", []),
                                   ("b", "BuildingSpace", "u", None, None, None, None, [{"type": "isObservedBy", "dst": "s"}])], SCHEMAS["graph_nodes"])
    observed = _weather(spark, [(T(2023, 1, 5), "10", "r1", T(2023, 1, 6))])
    asked = []

    def provider(requests):
        asked.extend((r.date_ini, r.date_end) for r in requests.collect())
        return observed

    for now in (T(2023, 1, 6), T(2023, 1, 7)):
        col.collect_weather(spark, nodes, provider, now, col.StateFolders(str(tmp_path / "w")), f"run-{now.day}")
    assert asked == [(T(2022, 1, 1), T(2023, 1, 7)), (T(2023, 1, 5), T(2023, 1, 8))]


def test_imported_supplies_are_current_records(spark, sf_dir):
    latest = {r.id: r for r in read_table(spark, sf_dir, "site_records").where("kind = 'supply'").orderBy("imported_at").collect()}
    found = {r.dev_gem_id: r for r in buildings.entity_import(spark, sf_dir).collect()}
    assert {i: r.namesupply for i, r in found.items()} == {i: r.name for i, r in latest.items()}
