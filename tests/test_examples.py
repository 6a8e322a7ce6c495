"""Hand-derived examples of the collection, cleaning and report rules on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from gridkeep.functions.ordinals import with_ordinal
from gridkeep.operators import catalog as cat
from gridkeep.operators import consumption as cons
from gridkeep.operators import envelopes as env
from gridkeep.operators import gateways as gw
from gridkeep.operators import incremental as inc
from gridkeep.operators import store

D = dt.date
SUPPLY = "`cups` STRING, `distributorCode` STRING, `pointType` INT, `validDateFrom` STRING, `validDateTo` STRING, `nif` STRING, `address` STRING"


def _supplies(spark, rows):
    return spark.createDataFrame(rows, SUPPLY)


def test_validity_open_and_finished(spark):
    s = _supplies(spark, [("a", "1", 1, "2021/01/01", "", "n", None), ("b", "1", 1, "2021/01/01", "2021/06/11", "n", None),
                          ("c", "1", 1, "2021/01/01", "2021/06/12", "n", None), ("d", "1", 1, "2021/01/01", "2021-06-01", "n", None)])
    got = {r.cups: (r.finished, r.date_end) for r in inc.supply_validity(s, D(2021, 6, 10)).collect()}
    assert got == {"a": (False, D(2021, 6, 11)), "b": (True, D(2021, 6, 11)), "c": (False, D(2021, 6, 11)), "d": (False, D(2021, 6, 11))}


def test_validity_repeated_listing_open_wins(spark):
    s = _supplies(spark, [("a", "1", 1, "2021/3/1", "2021/05/01", "n", None), ("a", "1", 1, "2021/01/05", None, "m", None)])
    row = inc.supply_validity(s, D(2021, 6, 10)).collect()[0]
    assert (row.date_ini, row.finished, row.date_end) == (D(2021, 1, 5), False, D(2021, 6, 11))


def _chunks(spark, ini, end, finished, types=("data_1h",)):
    v = spark.createDataFrame([("x", ini, end, finished)], "`cups` STRING, `date_ini` DATE, `date_end` DATE, `finished` BOOLEAN")
    return [r.chunk_key for r in inc.plan_chunks(v, types).orderBy("data_type", "seq").collect()]


def test_chunks_hourly_finished_and_open(spark):
    assert _chunks(spark, D(2021, 1, 1), D(2021, 6, 15), True) == [
        "2021-01-01~2021-03-01", "2021-03-02~2021-05-02", "2021-05-03~2021-06-15"]
    assert _chunks(spark, D(2021, 1, 1), D(2021, 6, 15), False)[-1] == "2021-05-03~2021-07-03"


def test_chunks_one_day_leftover_gets_no_chunk(spark):
    assert _chunks(spark, D(2021, 1, 1), D(2021, 3, 2), True) == ["2021-01-01~2021-03-01"]


def test_chunks_month_recurrence_carries_clamping(spark):
    starts = [k.split("~")[0] for k in _chunks(spark, D(2020, 12, 29), D(2021, 6, 15), False)]
    assert starts[:3] == ["2020-12-29", "2021-03-01", "2021-05-02"]


def test_chunks_quarter_hourly_cover_sixteen_dates(spark):
    keys = _chunks(spark, D(2021, 1, 1), D(2021, 2, 1), True, ("data_15m",))
    assert keys == ["2021-01-01~2021-01-16", "2021-01-17~2021-02-01"]


def _expected(spark, rows):
    df = spark.createDataFrame(rows, "`data_type` STRING, `ini` DATE, `end` DATE")
    return [r.e for r in df.select(inc.expected_count(F.col("data_type"), F.col("ini"), F.col("end")).alias("e")).collect()]


def test_expected_counts_follow_madrid_daylight_saving(spark):
    assert _expected(spark, [("data_1h", D(2021, 1, 1), D(2021, 3, 1)), ("data_1h", D(2021, 3, 1), D(2021, 5, 1)),
                             ("data_1h", D(2021, 9, 1), D(2021, 11, 1))]) == [1440, 1487, 1489]
    assert _expected(spark, [("data_15m", D(2021, 1, 1), D(2021, 1, 16)), ("data_15m", D(2021, 3, 20), D(2021, 4, 4))]) == [1536, 1532]
    assert _expected(spark, [("max_power", D(2021, 1, 1), D(2021, 7, 1)), ("max_power", D(2020, 8, 31), D(2021, 2, 28))]) == [7, 7]


LEDGER = ("`cups` STRING, `data_type` STRING, `chunk_key` STRING, `date_ini_block` DATE, `date_end_block` DATE, "
          "`values` INT, `total` INT, `retries` INT, `planned_run` BIGINT")


def test_repair_failed_fetch_spends_last_retry(spark):
    ledger = spark.createDataFrame([("x", "data_1h", "k", D(2021, 1, 1), D(2021, 1, 1), 10, 24, 1, 0)], LEDGER)
    readings = spark.createDataFrame([], "`cups` STRING, `data_type` STRING, `datetime` TIMESTAMP")
    out = inc.apply_fetch_outcomes(inc.select_repair_chunks(ledger), readings).collect()[0]
    assert (out["values"], out.retries) == (0, 0)
    again = ledger.withColumn("values", F.lit(0)).withColumn("retries", F.lit(0))
    assert inc.select_repair_chunks(again).count() == 0


def test_batches_of_four_after_a_single_first(spark):
    s = _supplies(spark, [(f"c{i}", "1", 1, "2021/01/01", None, "n", None) for i in range(10)])
    got = [r.batch for r in inc.assign_batches(s).orderBy("i").collect()]
    assert got == [0, 1, 1, 1, 1, 2, 2, 2, 2, 3]


def test_object_ids_and_camel_case(spark):
    df = spark.createDataFrame([("(analog-input, 37)", "multi-state-value"), ("37", "analogInput"), ("junk", None)],
                               "`o` STRING, `t` STRING")
    got = [tuple(r) for r in df.select(cat.normalize_object_id(F.col("o")), cat.normalize_type(F.col("t"))).collect()]
    assert got == [(37, "multiStateValue"), (37, "analogInput"), (None, None)]


def test_mask_bits(spark):
    df = spark.createDataFrame([("255.255.240.0",), ("255.255.255",), ("255.256.0.0",), (None,)], "`m` STRING")
    assert [r[0] for r in df.select(gw.mask_bit_count(F.col("m"))).collect()] == [20, None, None, None]


def test_composite_key_with_absent_part(spark):
    df = spark.createDataFrame([("1", None, "3", "p")], "`a` STRING, `b` STRING, `c` STRING, `payload` STRING")
    row = store.composite_row_key(df, ["a", "b", "c"]).collect()[0]
    assert (row.row_key, row.asDict().keys() == {"row_key", "payload"}) == ("1~~3", True)


def _cells(spark, rows):
    return spark.createDataFrame(rows, "`row_key` STRING, `family` STRING, `qualifier` STRING, `value` STRING, `version` BIGINT")


def test_upsert_keeps_absent_cells_and_null_overwrites(spark):
    old = _cells(spark, [("k", "f", "x", "1", 1), ("k", "f", "y", "2", 1)])
    new1 = _cells(spark, [("k", "f", "x", "5", 2)])
    new2 = _cells(spark, [("k", "f", "y", None, 2)])
    assert {r.qualifier: r.value for r in store.upsert_cells(old, new1).collect()} == {"x": "5", "y": "2"}
    assert {r.qualifier: r.value for r in store.upsert_cells(old, new2).collect()} == {"x": "1", "y": None}


def test_envelopes_of_two_thousand_and_one_records(spark):
    recs = spark.range(2001).select(F.lit("g").alias("g"), F.col("id"))
    e = env.pack_envelopes(recs, ["g"], ["id"], F.col("id").cast("string"), {"source": F.lit("s")})
    got = sorted((r.message_part, r.n_records) for r in e.collect())
    assert got == [("1/3", 1000), ("2/3", 1000), ("3/3", 1)]
    assert env.pack_envelopes(recs.limit(0), ["g"], ["id"], F.col("id").cast("string"), {}).count() == 0


POLL = ("`building_id` STRING, `building_name` STRING, `date` TIMESTAMP, `successful` BOOLEAN, "
        "`devices_logs` ARRAY<STRUCT<`device_name`: STRING, `device_id`: INT, `device_type`: STRING, `successful`: BOOLEAN>>")


def test_unmatched_rows_drop_repeats_on_one_side(spark):
    a = spark.createDataFrame([("a",), ("b",), ("b",)], "`k` STRING")
    b = spark.createDataFrame([("a",), ("c",)], "`k` STRING")
    assert [r.k for r in cat.unmatched_rows(a, b, ["k"]).collect()] == ["c"]


def test_ordinal_is_dense_and_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    got = with_ordinal(df, ["v"], name="n", group_cols=["g"], num_partitions=5)
    rows = got.groupBy("g").agg(F.min("n").alias("lo"), F.max("n").alias("hi"), F.count("*").alias("c"), F.countDistinct("n").alias("d")).collect()
    for r in rows:
        assert (r.lo, r.hi, r.d) == (0, r.c - 1, r.c)
    check = got.where("g = 0").orderBy("v").select("n").collect()
    assert [r.n for r in check] == list(range(len(check)))


def test_corrections_and_latest_reading(spark):
    schema = "`cups` STRING, `datetime` TIMESTAMP, `consumptionKWh` DOUBLE, `obtainMethod` STRING, `data_type` STRING, `run_id` STRING, `fetched_at` TIMESTAMP"
    t = dt.datetime(2023, 1, 1)
    rows = [("c", t, 1.0, "Real", "data_1h", "r1", t), ("c", t, None, "Real", "data_1h", "r2", t + dt.timedelta(days=1)),
            ("d", t, 2.0, "Real", "data_1h", "r1", t), ("d", t, 2.0, "Real", "data_1h", "r2", t)]
    df = spark.createDataFrame(rows, schema)
    stored = {r.cups: r.consumptionKWh for r in cons.stored_readings(df).collect()}
    assert stored == {"c": None, "d": 2.0}
    fixes = cons.reading_corrections(df).collect()
    assert [(r.cups, r.first_value, r.latest_value, r.fetches) for r in fixes] == [("c", 1.0, None, 2)]


def test_kafka_delivery_needs_its_connector(spark):
    import pytest

    msgs = spark.createDataFrame([("t", "k", 1, "{}")], "`topic` STRING, `message_key` STRING, `n_records` INT, `value` STRING")
    with pytest.raises(RuntimeError, match="Kafka connector"):
        env.write_topics(msgs, kafka_servers="localhost:1")


def test_request_details_keep_unlisted_chunks(spark):
    s = _supplies(spark, [("a", "0021", 5, "2021/01/01", None, "n2", None), ("a", "0031", 3, "2021/01/01", None, "n1", None)])
    chunks = spark.createDataFrame(
        [("a", "data_15m", "k1", D(2021, 1, 1), D(2021, 1, 16), 0, 1536, 6, 0),
         ("z", "data_1h", "k2", D(2021, 1, 1), D(2021, 3, 1), 0, 1440, 6, 0)], LEDGER)
    got = {r.cups: (r.distributor_code, r.point_type, r.measurement_type, r.batch_key) for r in inc.request_details(chunks, s).collect()}
    assert got == {"a": ("0031", "3", "1", "n1~0"), "z": (None, None, None, None)}
