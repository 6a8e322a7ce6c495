"""Metering-provider jobs: series, resume windows, cursors and the per-frequency store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.operators import metering as met
from gridkeep.operators import store
from gridkeep.session import ensure_utc, scratch_path
from gridkeep.tables import read_table

NOW = dt.datetime(2023, 12, 20, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
RESUME_AFTER = "100500"
RESUME_LIMIT = 50


def _metering(spark, tables_dir):
    ensure_utc(spark)
    return read_table(spark, tables_dir, "metering")


def _cursors(spark, tables_dir):
    return read_table(spark, tables_dir, "cursors")


def _series(spark, tables_dir):
    return met.expand_frequencies(met.series_devices(_metering(spark, tables_dir), _cursors(spark, tables_dir)), "all")


_SERIES_SQL = """
series AS (SELECT device, f.frequency FROM (SELECT device FROM metering UNION SELECT device FROM cursors) d,
           (VALUES ('hourly', 1), ('daily', 6), ('monthly', 12)) f(frequency, m)),
steps AS (SELECT * FROM (VALUES ('hourly', 1), ('daily', 6), ('monthly', 12)) f(frequency, m)),
starts AS (SELECT s.device, s.frequency, st.m, c.date_to AS start FROM series s JOIN steps st USING (frequency)
           LEFT JOIN cursors c USING (device, frequency)),
w AS (
  SELECT device, frequency, m, 0 AS window_no, start AS window_from FROM starts
  WHERE start IS NOT NULL AND start < TIMESTAMPTZ '2023-12-20 00:00:00+00'
  UNION ALL
  SELECT device, frequency, m, window_no + 1, window_from + to_months(m) + INTERVAL 1 DAY FROM w
  WHERE window_from + to_months(m) + INTERVAL 1 DAY < TIMESTAMPTZ '2023-12-20 00:00:00+00'),
windows AS (SELECT device, frequency, window_no, window_from, window_from + to_months(m) AS window_to FROM w),
fetched AS (SELECT m.* FROM metering m JOIN windows w ON m.device = w.device AND m.frequency = w.frequency
            AND m.datetime BETWEEN w.window_from AND w.window_to)
"""


def expand_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metering device with each of the three frequencies."""
    return _series(spark, tables_dir)


EXPAND_FREQUENCIES_SQL = """
SELECT device, f.frequency FROM (SELECT device FROM metering UNION SELECT device FROM cursors) d,
       (VALUES ('hourly'), ('daily'), ('monthly')) f(frequency)
"""


def resume_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request windows per metering series from its cursor up to now, or an error row."""
    return met.resume_ranges(_series(spark, tables_dir), _cursors(spark, tables_dir), NOW)


RESUME_RANGES_SQL = (
    "WITH RECURSIVE "
    + _SERIES_SQL
    + """
SELECT device, frequency, window_no::INTEGER AS window_no, window_from, window_to, NULL::VARCHAR AS error FROM windows
UNION ALL
SELECT device, frequency, NULL, NULL, NULL, 'no start date' FROM starts WHERE start IS NULL
"""
)


def _fetched(spark, tables_dir):
    windows = met.series_windows(_series(spark, tables_dir), _cursors(spark, tables_dir), NOW)
    return met.fetched_in_windows(_metering(spark, tables_dir), windows), windows


def advance_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursors widened to the readings fetched in this run's windows."""
    fetched, _ = _fetched(spark, tables_dir)
    return met.advance_cursors(_cursors(spark, tables_dir), fetched).select("device", "frequency", "date_from", "date_to")


ADVANCE_CURSORS_SQL = (
    "WITH RECURSIVE "
    + _SERIES_SQL
    + """,
seen AS (SELECT device, frequency, min(datetime) AS lo, max(datetime) AS hi FROM fetched GROUP BY ALL)
SELECT c.device, c.frequency,
       CASE WHEN c.date_from IS NULL THEN s.lo WHEN s.lo IS NULL THEN c.date_from ELSE least(c.date_from, s.lo) END AS date_from,
       CASE WHEN c.date_to IS NULL THEN s.hi WHEN s.hi IS NULL THEN c.date_to ELSE greatest(c.date_to, s.hi) END AS date_to
FROM cursors c LEFT JOIN seen s USING (device, frequency)
"""
)


def series_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp every series with the run time, clear old errors, and record failed logins and missing starts."""
    cursors, records = _cursors(spark, tables_dir), read_table(spark, tables_dir, "site_records")
    series = met.expand_frequencies(cursors.select("device"), "all")
    failures = met.series_accounts(records).join(met.failed_logins(records, NOW), "account")
    return met.series_status(series, cursors, met.series_windows(series, cursors, NOW), NOW, failures)


def measurement_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metering readings as interval records in epoch seconds."""
    return met.measurement_intervals(_metering(spark, tables_dir))


MEASUREMENT_INTERVALS_SQL = """
SELECT device AS building, frequency, datetime, value, epoch(datetime)::BIGINT AS measurement_start,
       epoch(CASE frequency WHEN 'hourly' THEN datetime + INTERVAL 1 HOUR WHEN 'daily' THEN datetime + INTERVAL 1 DAY
                            WHEN 'monthly' THEN datetime + INTERVAL 1 MONTH END)::BIGINT AS measurement_end
FROM metering
"""


def metering_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store readings per frequency (and month) under device~measurement_start; a re-import changes nothing."""
    from gridkeep.operators.partitioned_store import read_store
    from gridkeep.plans.collection import METERING_STORE_SCHEMA, store_metering

    root = scratch_path(spark, "metering_store")
    metering = _metering(spark, tables_dir)
    store_metering(metering, root)
    store_metering(read_store(spark, root, METERING_STORE_SCHEMA, ["frequency", "month"]).select(
        "device", "frequency", "datetime", "value", "run_id", "fetched_at"), root)
    stored = read_store(spark, root, METERING_STORE_SCHEMA, ["frequency", "month"])
    return stored.select("frequency", "row_key", "device", "measurement_start", "measurement_end", "value")


METERING_STORE_SQL = """
SELECT frequency, device || '~' || epoch(datetime)::BIGINT::VARCHAR AS row_key, device, epoch(datetime)::BIGINT AS measurement_start,
       epoch(CASE frequency WHEN 'hourly' THEN datetime + INTERVAL 1 HOUR WHEN 'daily' THEN datetime + INTERVAL 1 DAY
                            WHEN 'monthly' THEN datetime + INTERVAL 1 MONTH END)::BIGINT AS measurement_end,
       arg_max_null(value, (fetched_at, run_id)) AS value
FROM metering GROUP BY frequency, device, datetime
"""


def scan_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metering table as it stood at an earlier time, with write times."""
    return met.scan_as_of(_metering(spark, tables_dir), AS_OF)


SCAN_AS_OF_SQL = """
SELECT device, frequency, datetime, arg_max_null(value, (fetched_at, run_id)) AS value, max(fetched_at) AS version
FROM metering WHERE fetched_at < TIMESTAMPTZ '2023-06-01 00:00:00+00' GROUP BY ALL
"""


def upsert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the whole cursor of every series seen in the readings; other cursors stay."""
    metering = _metering(spark, tables_dir)
    new = metering.groupBy("device", "frequency").agg(
        F.min("datetime").alias("date_from"),
        F.max("datetime").alias("date_to"),
    ).select(
        "device",
        "frequency",
        "date_from",
        "date_to",
        F.lit(NOW).alias("updated"),
        F.lit(None).cast("string").alias("error_log"),
        F.lit(None).cast("string").alias("error_data"),
    )
    return store.upsert_state(_cursors(spark, tables_dir), new, ["device", "frequency"])


UPSERT_STATE_SQL = """
WITH new AS (SELECT device, frequency, min(datetime) AS date_from, max(datetime) AS date_to,
                    TIMESTAMPTZ '2023-12-20 00:00:00+00' AS updated, NULL::VARCHAR AS error_log, NULL::VARCHAR AS error_data
             FROM metering GROUP BY ALL)
SELECT * FROM cursors c WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.device = c.device AND n.frequency = c.frequency)
UNION ALL SELECT * FROM new
"""


def resume_after_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next devices of the work list after a given id, compared as text."""
    return met.resume_after_key(_cursors(spark, tables_dir), RESUME_AFTER, RESUME_LIMIT)


RESUME_AFTER_KEY_SQL = """
SELECT row_number() OVER (ORDER BY device)::INTEGER AS pos, device FROM (
  SELECT DISTINCT device FROM cursors WHERE device > '100500' ORDER BY device LIMIT 50)
"""


def run_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows gathered and series touched per fetch run of both providers."""
    return met.run_counters(read_table(spark, tables_dir, "consumption"), _metering(spark, tables_dir))


RUN_COUNTERS_SQL = """
SELECT 'consumption' AS source, run_id, count(*)::BIGINT AS gathered, count(DISTINCT (cups, data_type))::BIGINT AS series,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch FROM consumption GROUP BY run_id
UNION ALL
SELECT 'metering', run_id, count(*)::BIGINT, count(DISTINCT (device, frequency))::BIGINT, min(fetched_at), max(fetched_at)
FROM metering GROUP BY run_id
"""


def daily_metering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of the second provider's hourly readings per device, from the latest fetch of each hour."""
    return met.daily_metering(met.metering_store(_metering(spark, tables_dir)))


DAILY_METERING_SQL = """
WITH s AS (SELECT device, datetime, arg_max_null(value, (fetched_at, run_id)) AS value FROM metering
           WHERE frequency = 'hourly' GROUP BY device, datetime)
SELECT device, CAST(datetime AS DATE) AS day, sum(value) AS value, count(*)::BIGINT AS readings,
       count(value)::BIGINT AS with_value
FROM s GROUP BY ALL
"""
