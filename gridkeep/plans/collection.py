"""Collection runs for consumption, metering and weather.

Every run follows the same order, so a stop at any point is safe:

1. plan what to fetch from the last committed state;
2. fetch and **land** the responses once (a task retry re-lands the same rows);
3. upsert the landed records into the keyed store;
4. commit the new state (ledger or cursors) as a new version, replacing
   whole rows per touched key.

Readings stores are partitioned by type and month and only the partitions a
run touches are rewritten (see ``operators.partitioned_store``).

A rerun starts again from the last committed state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridkeep.functions.dates import local_date
from gridkeep.operators import consumption as cons
from gridkeep.operators import graph as gr
from gridkeep.operators import incremental as inc
from gridkeep.operators import metering as met
from gridkeep.operators import store
from gridkeep.operators import weather as wx
from gridkeep.operators.partitioned_store import read_store, upsert_store
from gridkeep.tables import SCHEMAS

CONSUMPTION_STORE_SCHEMA = "`row_key` STRING, " + SCHEMAS["consumption"] + ", `month` INT"
LEDGER_STORE_SCHEMA = SCHEMAS["ledger"] + ", `year` INT"
LEDGER_PARTITIONS = ["data_type", "year"]
METERING_STORE_SCHEMA = (
    "`row_key` STRING, `measurement_start` BIGINT, `measurement_end` BIGINT, " + SCHEMAS["metering"] + ", `month` INT"
)

WEATHER_STORE_SCHEMA = (
    "`row_key` STRING, `station_id` STRING, `ts` TIMESTAMP, `variable` STRING, `value` STRING, "
    "`fetched_at` TIMESTAMP, `run_id` STRING, `month` INT"
)


TEMPERATURE_SCHEMA = (
    "`station_id` STRING, `day` DATE, `hours` BIGINT, `mean_temperature` DOUBLE, `min_temperature` DOUBLE, "
    "`max_temperature` DOUBLE, `month` INT"
)


def local_month(ts: str) -> Column:
    """yyyymm of the Madrid calendar month of an instant."""
    return F.date_format(local_date(ts), "yyyyMM").cast("int")


def month_key(ts: str | Column = "datetime") -> Column:
    """yyyymm of a UTC instant: the time partition of the readings stores."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def store_consumption(landed: DataFrame, root: str) -> int:
    """Latest fetch per (cups, datetime) under row key cups~timestamp.

    Partitioned by (data_type, month).  The key has no data type, so a touched month is merged over all of them.
    """
    cols = ["cups", "datetime", "consumptionKWh", "obtainMethod", "data_type", "run_id", "fetched_at"]
    batch = landed.select(*cols).withColumn("month", month_key())

    def reduce(df: DataFrame) -> DataFrame:
        return cons.stored_readings(df.select(*cols)).select("row_key", *cols).withColumn("month", month_key())

    return upsert_store(
        batch, root, CONSUMPTION_STORE_SCHEMA, ["data_type", "month"], reduce, sort_by=["row_key"], merge_by=["month"]
    )


def commit_ledger(changes: DataFrame, root: str) -> int:
    """Replace whole ledger rows per chunk key, rewriting only the (data_type, year) partitions touched."""
    batch = changes.select(*LEDGER_COLUMNS).withColumn("year", F.year("date_ini_block"))

    def reduce(df: DataFrame) -> DataFrame:
        return store.latest_per_key(df, inc.LEDGER_KEYS, ["_new"]).drop("_new")

    return upsert_store(batch, root, LEDGER_STORE_SCHEMA, LEDGER_PARTITIONS, reduce, sort_by=["cups", "chunk_key"])


def read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    current = read_store(spark, root, LEDGER_STORE_SCHEMA, LEDGER_PARTITIONS)
    return None if current is None else current.select(*LEDGER_COLUMNS)


def store_metering(landed: DataFrame, root: str) -> int:
    """Latest fetch per (frequency, device, datetime) under row key device~measurement_start, per (frequency, month)."""
    cols = ["device", "frequency", "datetime", "value", "run_id", "fetched_at"]
    keyed = ["row_key", "measurement_start", "measurement_end", *cols]
    batch = landed.select(*cols).withColumn("month", month_key())

    def reduce(df: DataFrame) -> DataFrame:
        return met.metering_store(df.select(*cols)).select(*keyed).withColumn("month", month_key())

    return upsert_store(batch, root, METERING_STORE_SCHEMA, ["frequency", "month"], reduce, sort_by=["row_key"])


def store_weather(fetched: DataFrame, root: str) -> int:
    """Latest write per position, time and variable under row key station_id~timestamp, committed per month."""

    def reduce(df: DataFrame) -> DataFrame:
        key = F.concat_ws("~", "station_id", F.unix_seconds("ts").cast("string"))
        return wx.latest_values(df).withColumn("row_key", key).withColumn("month", month_key("ts"))

    batch = wx.weather_values(fetched).withColumn("month", month_key("ts"))
    return upsert_store(batch, root, WEATHER_STORE_SCHEMA, ["month"], reduce, sort_by=["row_key"])


def refresh_temperatures(spark: SparkSession, fetched: DataFrame, folders: StateFolders) -> DataFrame:
    """Stores a weather fetch and renews the daily temperatures of the local months that it touches.

    Returns all daily temperatures, kept under ``<root>/temperatures`` by month.
    """
    store_weather(fetched, folders.readings)
    day = F.make_date(F.floor(F.col("month") / 100), F.col("month") % 100, F.lit(1))
    months = fetched.select(local_month("ts").alias("month")).distinct().checkpoint()
    # A local month can begin in the UTC month before it.
    stored = months.unionByName(months.select(F.date_format(F.add_months(day, -1), "yyyyMM").cast("int").alias("month"))).distinct()
    cells = read_store(spark, folders.readings, WEATHER_STORE_SCHEMA, ["month"], lambda m: m.join(stored, "month", "left_semi"))
    renewed = wx.daily_temperatures(cells).withColumn("month", F.date_format("day", "yyyyMM").cast("int"))
    renewed = renewed.join(months, "month", "left_semi").select(*(c.split("`")[1] for c in TEMPERATURE_SCHEMA.split(", ")))
    root = f"{folders.root}/temperatures"
    upsert_store(renewed, root, TEMPERATURE_SCHEMA, ["month"], lambda rows: rows.where("_new"), sort_by=["station_id", "day"])
    return read_store(spark, root, TEMPERATURE_SCHEMA, ["month"])


LEDGER_COLUMNS = ["cups", "data_type", "chunk_key", "date_ini_block", "date_end_block", "values", "total", "retries", "planned_run"]
CURSOR_COLUMNS = ["device", "frequency", "date_from", "date_to", "updated", "error_log", "error_data"]


@dataclass
class StateFolders:
    """Where a run keeps its landed fetches, its store and its committed state."""

    root: str

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def counters(self) -> str:
        return f"{self.root}/counters"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    @property
    def intervals(self) -> str:
        return f"{self.root}/intervals"


def _as_records(landed: DataFrame, run_id: str, fetched_at: dt.datetime) -> DataFrame:
    """Records of a landed fetch: status rows of per-request fetchers dropped, run id and fetch time filled in."""
    out = landed
    if "_status" in out.columns:
        out = out.where(F.col("_status").isNull()).drop("_status", "_records", "_error")
    if "run_id" not in out.columns:
        out = out.withColumn("run_id", F.lit(run_id))
    if "fetched_at" not in out.columns:
        out = out.withColumn("fetched_at", F.lit(fetched_at))
    return out


def _land(records: DataFrame, path: str, metrics: Observation | None = None) -> DataFrame:
    """Write fetched records once, in a fresh attempt folder, and read them back.

    ``metrics`` counts the records while they are written.
    """
    if metrics is not None:
        is_record = F.col("_status").isNull() if "_status" in records.columns else F.lit(True)
        records = records.observe(metrics, F.count_if(is_record).alias("gathered"))
    attempt_path = f"{path}/attempt={store.new_attempt()}"
    records.write.parquet(attempt_path)
    return records.sparkSession.read.parquet(attempt_path)


# Consumption ---------------------------------------------------------------


def collect_consumption(
    spark: SparkSession,
    supplies: DataFrame,
    initial_ledger: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    mode: str,
    today: dt.date,
    folders: StateFolders,
    run_id: str,
    fetched_at: dt.datetime | None = None,
) -> DataFrame:
    """One collection run in 'last' or 'repair' mode; returns the committed ledger.

    ``fetch`` receives one row per chunk to fetch: the ledger fields plus
    ``distributor_code``, ``measurement_type``, ``point_type`` and the
    account ``batch_key`` (see ``incremental.request_details``).  Records
    without their own ``run_id`` / ``fetched_at`` get ``run_id`` and
    ``fetched_at`` (default: midnight of ``today``); status rows of a
    per-request fetcher are kept in the landed folder but not stored.
    """
    if mode not in ("last", "repair"):
        raise ValueError("mode must be 'last' or 'repair'")
    committed = read_ledger(spark, folders.state)
    ledger = (committed if committed is not None else initial_ledger).select(*LEDGER_COLUMNS)

    validity = inc.supply_validity(supplies, today)
    merged = inc.merge_ledger(ledger, inc.plan_chunks(validity, inc.READING_TYPES)).checkpoint(eager=True)
    if mode == "last":
        picked = inc.select_last_chunks(merged.drop("is_new"), today + dt.timedelta(days=1))
    else:
        picked = inc.select_repair_chunks(merged.drop("is_new"))

    requests = inc.request_details(picked, supplies)
    stamp = fetched_at or dt.datetime.combine(today, dt.time())
    landed = _as_records(_land(fetch(requests), f"{folders.landed}/run={run_id}"), run_id, stamp)
    store_consumption(landed, folders.readings)

    counts = landed.groupBy(*inc.LEDGER_KEYS).agg(F.count_distinct("datetime").alias("_n"))
    updated = picked.join(counts, inc.LEDGER_KEYS, "left").withColumn("values", F.coalesce("_n", F.lit(0)).cast("int"))
    if mode == "repair":
        updated = updated.withColumn("retries", (F.col("retries") - 1).cast("int"))
    updated = updated.select(*LEDGER_COLUMNS)
    # The first commit holds the whole ledger; later ones only new and refetched chunks.
    base = merged if committed is None else merged.where("is_new")
    changes = base.select(*LEDGER_COLUMNS).join(updated.select(*inc.LEDGER_KEYS), inc.LEDGER_KEYS, "left_anti").unionByName(updated)
    commit_ledger(changes, folders.state)
    return read_ledger(spark, folders.state)


# Metering ------------------------------------------------------------------


def _write_messages(per_series: DataFrame, stage: str, message: Column, folders: StateFolders, run_id: str) -> None:
    """Leaves a message for each series whose stage has just ended."""
    messages = met.stage_messages(per_series, stage, dt.datetime.now(dt.timezone.utc), message)
    messages.write.parquet(f"{folders.messages}/run_id={run_id}/attempt={store.new_attempt()}")


def harmonize_metering(spark: SparkSession, folders: StateFolders, run_id: str) -> DataFrame:
    """Writes the readings that a run landed as interval records, and a message for each series."""
    landed = spark.read.parquet(f"{folders.landed}/run={run_id}")
    if "_status" in landed.columns:
        landed = landed.where("_status IS NULL")
    path = f"{folders.intervals}/run={run_id}/attempt={store.new_attempt()}"
    met.measurement_intervals(landed).write.parquet(path)
    intervals = spark.read.parquet(path)
    counts = intervals.groupBy(F.col("building").alias("device"), "frequency").agg(F.count(F.lit(1)).alias("_n"))
    _write_messages(counts, "harmonize", F.concat(F.lit("harmonized "), F.col("_n"), F.lit(" intervals")), folders, run_id)
    return intervals


def read_messages(spark: SparkSession, folders: StateFolders) -> DataFrame:
    """All messages of all runs: run_id, device, frequency, stage, at, message."""
    return spark.read.parquet(folders.messages).drop("attempt")


def read_report(spark: SparkSession, folders: StateFolders, run_id: str) -> DataFrame:
    """The report per account that a metering run left."""
    return spark.read.parquet(f"{folders.reports}/run={run_id}").drop("attempt")


def collect_metering(
    spark: SparkSession,
    devices: DataFrame,
    initial_cursors: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    now: dt.datetime,
    folders: StateFolders,
    run_id: str,
    start: dt.datetime | None = None,
    site_records: DataFrame | None = None,
) -> DataFrame:
    """Resume every device and frequency from its cursor, fetch window by window, store, commit cursors.

    ``fetch`` receives one row per request window (device, frequency, window_no, window_from, window_to).  Failed
    requests of a per-request fetcher end up in the series' ``error_log``.  The run's counters are the readings
    gathered, the series saved (with readings) and the series finished (fetched without an error).

    With ``site_records``, the series of an account whose login failed make no calls and keep its error; the other
    series go on.  If the fetcher reports its calls, the run then also leaves a report per account.  Each series gets
    a message when a stage ends for it.
    """
    committed = store.read_current(spark, folders.state)
    cursors = (committed if committed is not None else initial_cursors).select(*CURSOR_COLUMNS)
    series = met.expand_frequencies(devices.unionByName(cursors.select("device")), "all")
    windows = met.series_windows(series, cursors, now, start).checkpoint(eager=True)

    requests, failures = met.window_requests(windows), None
    if site_records is not None:
        accounts = met.series_accounts(site_records)
        failures = accounts.join(met.failed_logins(site_records, now), "account").select("device", "error")
        requests = requests.join(failures, "device", "left_anti")

    metrics = Observation()
    answers = _land(fetch(requests), f"{folders.landed}/run={run_id}", metrics)
    landed = _as_records(answers, run_id, now)
    seen = landed.groupBy(*met.SERIES_KEYS).agg(
        F.min("datetime").alias("_lo"), F.max("datetime").alias("_hi"), F.count(F.lit(1)).alias("_n")
    ).checkpoint()
    gathered = F.concat(F.lit("gathered "), F.col("_n"), F.lit(" readings from "), F.col("_lo"), F.lit(" to "), F.col("_hi"))
    _write_messages(seen, "gather", gathered, folders, run_id)
    store_metering(landed, folders.readings)
    _write_messages(seen, "store", F.concat(F.lit("stored up to "), F.col("_hi")), folders, run_id)

    if "_status" in answers.columns:
        broken = answers.where("_status = 'error'").groupBy("device").agg(F.min("_error").alias("error"))
        failures = broken if failures is None else failures.unionByName(broken)
    status = met.series_status(series, cursors, windows, now, failures).checkpoint()
    if site_records is not None and "_status" in answers.columns:
        report = met.run_report(status, answers.where("_status IS NOT NULL"), accounts)
        report.write.parquet(f"{folders.reports}/run={run_id}/attempt={store.new_attempt()}")
    new_cursors = status.join(seen, met.SERIES_KEYS, "left").select(
        *met.SERIES_KEYS,
        F.least("date_from", "_lo").alias("date_from"),
        F.greatest("date_to", "_hi").alias("date_to"),
        "updated",
        "error_log",
        "error_data",
    )
    finished = status.where("error_log IS NULL AND error_data IS NULL").count()
    counters = seen.agg(
        F.lit(metrics.get["gathered"]).cast("bigint").alias("gathered"),
        F.count(F.lit(1)).alias("saved"),
        F.lit(finished).cast("bigint").alias("finished"),
    )
    counters.write.parquet(f"{folders.counters}/run={run_id}/attempt={store.new_attempt()}")
    store.write_version(store.upsert_state(cursors, new_cursors, met.SERIES_KEYS), folders.state)
    return store.read_current(spark, folders.state, SCHEMAS["cursors"])


# Weather -------------------------------------------------------------------


def collect_weather(
    spark: SparkSession,
    graph_nodes: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    now: dt.datetime,
    folders: StateFolders,
    run_id: str,
) -> DataFrame:
    """List observed positions, resume each from its cursor, fetch up to tomorrow, publish, commit cursors.

    ``fetch`` receives one row per position: station_id, latitude, longitude, date_ini and date_end, so that a provider
    sends only what is new.
    """
    grid = gr.station_grid(gr.observed_stations(graph_nodes)).checkpoint(eager=True)
    gr.work_list_lines(grid).write.text(f"{folders.root}/work_list/run={run_id}/attempt={store.new_attempt()}")
    previous = store.read_current(spark, folders.state)
    until = now + dt.timedelta(days=1)
    requests = grid.join(wx.request_starts(grid, previous), "station_id").withColumn("date_end", F.lit(until))
    fetched = fetch(requests).checkpoint(eager=True)  # the provider is called once
    cursors = wx.station_cursors(grid, fetched, now, previous)
    published = wx.with_station_id(fetched).join(cursors.select("station_id", "date_ini"), "station_id", "inner").where(
        (F.col("ts") >= F.col("date_ini")) & (F.col("ts") <= F.lit(until))
    )
    store_weather(_land(published.drop("date_ini"), f"{folders.landed}/run={run_id}"), folders.readings)
    touched = cursors.select("station_id", "date_ini", "date_end", F.lit("hourly_observations").alias("source"))
    base = previous if previous is not None else touched.limit(0)
    store.write_version(store.upsert_state(base.select(*touched.columns), touched, ["station_id"]), folders.state)
    return store.read_current(spark, folders.state).select("station_id", "date_ini", "date_end")


# Maximum power -------------------------------------------------------------


def _max_power_schema(periods: int) -> str:
    own = ", ".join(f"`datetime_period_{n}` BIGINT, `maxPower_period_{n}` DOUBLE" for n in range(1, periods + 1))
    return f"`row_key` STRING, `cups` STRING, `timestamp` BIGINT, {own}, `fetched_at` TIMESTAMP, `run_id` STRING, `month` INT"


def collect_max_power(
    spark: SparkSession,
    supplies: DataFrame,
    initial_ledger: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    today: dt.date,
    folders: StateFolders,
    run_id: str,
    periods: int = 6,
) -> DataFrame:
    """Monthly maximum-power records per supply in six-month chunks.

    Chunks are planned and merged into the ledger like consumption chunks;
    every incomplete chunk with attempts left is fetched.  Records are
    normalized (epoch seconds, periods without a time removed), stored under
    cups~timestamp, and the ledger is committed last.
    """
    committed = read_ledger(spark, folders.state)
    ledger = (committed if committed is not None else initial_ledger).select(*LEDGER_COLUMNS)
    validity = inc.supply_validity(supplies, today)
    merged = inc.merge_ledger(ledger, inc.plan_chunks(validity, ("max_power",))).checkpoint(eager=True)
    picked = inc.select_repair_chunks(merged.drop("is_new").where(F.col("data_type") == "max_power"))
    landed = _as_records(_land(fetch(picked), f"{folders.landed}/run={run_id}"), run_id, dt.datetime.combine(today, dt.time()))
    normalized = cons.normalize_max_power(landed.drop(*inc.LEDGER_KEYS[2:]), periods)
    keyed = normalized.withColumn("row_key", F.concat_ws("~", "cups", F.col("timestamp").cast("string")))
    keyed = keyed.withColumn("month", month_key(F.timestamp_seconds("timestamp")))
    schema = _max_power_schema(periods)
    stored = keyed.select(*(c.split("`")[1] for c in schema.split(", ")))
    upsert_store(stored, folders.readings, schema, ["month"],
                 lambda rows: store.latest_per_key(rows.drop("_new"), ["row_key"], ["fetched_at"]), sort_by=["row_key"])
    counts = landed.groupBy(*inc.LEDGER_KEYS).agg(F.count_distinct("datetime").alias("_n"))
    updated = picked.join(counts, inc.LEDGER_KEYS, "left").select(
        *[F.coalesce("_n", F.lit(0)).cast("int").alias("values") if c == "values" else
          ((F.col("retries") - 1).cast("int").alias("retries") if c == "retries" else F.col(c)) for c in LEDGER_COLUMNS]
    )
    base = merged if committed is None else merged.where("is_new")
    changes = base.select(*LEDGER_COLUMNS).join(updated.select(*inc.LEDGER_KEYS), inc.LEDGER_KEYS, "left_anti").unionByName(updated)
    commit_ledger(changes, folders.state)
    return read_store(spark, folders.readings, schema, ["month"]).drop("month")
