"""Collection runs, graph walks, weather and metering rules on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F
from gridkeep.operators import weather as wx
from gridkeep.operators.consumption import MISSING_TIME_SENTINEL, normalize_max_power
from gridkeep.operators.entities import enrich_supplies
from gridkeep.plans import collection as col
from gridkeep.tables import SCHEMAS

D = dt.date
T = dt.datetime


def _nodes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["graph_nodes"])


def test_weather_cells_keep_variables_missing_from_newer_fetches(spark):
    rows = [
        ("41.1", "2.1", "h", T(2023, 1, 1), {"temperature": "10", "humidity": "0.5"}, "r1", T(2023, 1, 2)),
        ("41.1000", "2.100", "h", T(2023, 1, 1), {"temperature": "11"}, "r2", T(2023, 1, 3)),
    ]
    w = spark.createDataFrame(rows, SCHEMAS["weather"])
    got = {r.variable: r.value for r in wx.weather_cells(w).collect()}
    assert got == {"temperature": "11", "humidity": "0.5"}
    row = wx.upsert_weather_rows(w).collect()[0]
    assert (row.station_id, row.temperature, row.humidity, row.pressure) == ("41.100~2.100", "11", "0.5", None)


def test_max_power_sentinel_removes_period_and_power(spark):
    sentinel = T(1970, 1, 1) + dt.timedelta(seconds=MISSING_TIME_SENTINEL)
    df = spark.createDataFrame(
        [("c", T(2023, 1, 1), T(2023, 1, 5, 10), 3.5, sentinel, 9.9)],
        "`cups` STRING, `datetime` TIMESTAMP, `datetime_period_1` TIMESTAMP, `maxPower_period_1` DOUBLE, "
        "`datetime_period_2` TIMESTAMP, `maxPower_period_2` DOUBLE",
    )
    row = normalize_max_power(df, 2).collect()[0]
    assert (row.timestamp, row.datetime_period_1, row.maxPower_period_1, row.datetime_period_2, row.maxPower_period_2) == (
        1672531200, 1672912800, 3.5, None, None)


def test_enrich_supplies_suffixes_clashing_names(spark):
    sup = spark.createDataFrame([("s1", "b1", "ES1", "Sup"), ("s2", "zz", "ES2", "Sup2")], "`id` STRING, `id_centres_consum` STRING, `cups` STRING, `name` STRING")
    bld = spark.createDataFrame([("b1", "Escola")], "`id` STRING, `name` STRING")
    out = enrich_supplies(sup, bld)
    assert out.columns == ["dev_gem_id", "id_centres_consum", "cups", "namesupply", "namebuilding"]
    assert sorted(tuple(r) for r in out.collect()) == [("s1", "b1", "ES1", "Sup", "Escola"), ("s2", "zz", "ES2", "Sup2", None)]


def _consumption_inputs(spark):
    supplies = spark.createDataFrame([("c", "0021", 5, "2023/11/01", None, "n", None)], SCHEMAS["supplies"])
    ledger = spark.createDataFrame([], SCHEMAS["ledger"])
    start = T(2023, 11, 1) - dt.timedelta(hours=1)
    rows = [("c", start + dt.timedelta(hours=h), 1.0, "Real", "data_1h", "r", T(2023, 12, 20)) for h in range(0, 24 * 30)]
    landed = spark.createDataFrame(rows, SCHEMAS["consumption"])
    return supplies, ledger, landed
