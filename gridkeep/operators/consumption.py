"""Consumption readings: keyed store, corrections, gaps, daily totals and ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridkeep.functions.dates import MADRID, local_date
from gridkeep.functions.ordinals import with_ordinal
from gridkeep.operators.gaps import missing_runs
from gridkeep.operators.store import latest_per_key

# Reading step in seconds per data type.
STEP_SECONDS = {"data_1h": 3600, "data_15m": 900}

# Epoch seconds used by the provider for a missing time (NaT seen as seconds).
MISSING_TIME_SENTINEL = -9223372037

STORED_COLUMNS = ["row_key", "cups", "timestamp", "datetime", "consumptionKWh", "obtainMethod", "data_type"]


def normalize_consumption(consumption: DataFrame) -> DataFrame:
    """Adds ``timestamp``, whole epoch seconds of ``datetime``; every other field unchanged."""
    return consumption.withColumn("timestamp", F.unix_seconds("datetime"))


def stored_readings(landed: DataFrame) -> DataFrame:
    """One row per (cups, datetime): the latest fetch wins (ties: greater run_id), NULLs included.

    ``max_by`` over a (fetched_at, run_id) struct merges map-side, so a
    supply with a very large share of the readings does not load one task.
    """
    latest = latest_per_key(
        landed.select("cups", "datetime", "consumptionKWh", "obtainMethod", "data_type", "run_id", "fetched_at"),
        ["cups", "datetime"],
        ["fetched_at", "run_id"],
    )
    ts = F.unix_seconds("datetime")
    return latest.select(
        F.concat_ws("~", F.col("cups"), ts.cast("string")).alias("row_key"),
        "cups",
        ts.alias("timestamp"),
        "datetime",
        "consumptionKWh",
        "obtainMethod",
        "data_type",
        "fetched_at",
        "run_id",
    )


def reading_corrections(landed: DataFrame) -> DataFrame:
    """Readings fetched more than once with differing values (NULL is its own value).

    "Not all equal" is min <> max or a mix of NULL and non-NULL values, which
    keeps the whole aggregate partial (no distinct count).
    """
    v = F.col("consumptionKWh")
    order = F.struct("fetched_at", "run_id")
    agg = landed.groupBy("cups", "datetime").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(v).alias("_nv"),
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
        F.min_by(v, order).alias("first_value"),
        F.max_by(v, order).alias("latest_value"),
    )
    changed = (F.col("_lo") != F.col("_hi")) | ((F.col("_nv") > 0) & (F.col("_nv") < F.col("fetches")))
    return agg.where((F.col("fetches") >= 2) & changed).select("cups", "datetime", "fetches", "first_value", "latest_value")


def daily_consumption(stored: DataFrame, zone: str = MADRID) -> DataFrame:
    """Energy, reading count and estimated readings per supply, type and local day."""
    return stored.groupBy("cups", "data_type", local_date("datetime", zone).alias("day")).agg(
        F.sum("consumptionKWh").alias("kwh"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("obtainMethod") == "Estimada").alias("estimated"),
    )


def sort_series(stored: DataFrame) -> DataFrame:
    """Position 1, 2, ... of each reading in its (cups, data_type) series by time.

    The ordinal is computed over range partitions, so a long series is split
    across tasks instead of being sorted in one.
    """
    return with_ordinal(
        stored.select("cups", "data_type", "datetime", "consumptionKWh"),
        ["datetime"],
        name="pos",
        group_cols=["cups", "data_type"],
        start=1,
    ).select("cups", "data_type", "datetime", "pos", "consumptionKWh")


def series_gaps(stored: DataFrame, per_slice: int = 4096) -> DataFrame:
    """Maximal runs of missing slots between a series' first and last reading.

    Slots are counted from the first reading, so a reading between two slots fills neither.
    """
    keys = ["cups", "data_type"]
    step = F.when(F.col("data_type") == "data_15m", F.lit(STEP_SECONDS["data_15m"])).otherwise(F.lit(STEP_SECONDS["data_1h"]))
    times = stored.select(*keys, F.unix_seconds("datetime").alias("t"), step.alias("step"))
    spans = times.groupBy(*keys, "step").agg(F.min("t").alias("start"), F.max("t").alias("stop"))
    since = F.col("t") - F.col("start")
    slots = times.join(spans.select(*keys, "start"), keys).where(since % F.col("step") == 0)
    slots = slots.select(*keys, F.floor(since / F.col("step")).alias("slot"))
    # A slot behind the last one closes a series that ends between two slots.
    behind = spans.select(*keys, (F.floor((F.col("stop") - F.col("start")) / F.col("step")) + 1).alias("slot"))
    runs = missing_runs(slots.unionByName(behind), keys, per_slice).join(spans, keys)

    def time(slot: str) -> Column:
        return F.timestamp_seconds(F.col("start") + F.col(slot) * F.col("step"))

    return runs.select(
        *keys,
        time("first_missing").alias("gap_start"),
        time("last_missing").alias("gap_end"),
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_slots"),
    )


def normalize_max_power(records: DataFrame, periods: int = 6) -> DataFrame:
    """Record and per-period times as epoch seconds; a period whose time is missing loses its power too."""
    cols = [F.col(c) for c in records.columns if c != "datetime" and not c.startswith(("datetime_period_", "maxPower_period_"))]
    out = [*cols, F.unix_seconds("datetime").alias("timestamp")]
    for n in range(1, periods + 1):
        t = F.unix_seconds(F.col(f"datetime_period_{n}"))
        present = t.isNotNull() & (t != F.lit(MISSING_TIME_SENTINEL))
        out.append(F.when(present, t).alias(f"datetime_period_{n}"))
        out.append(F.when(present, F.col(f"maxPower_period_{n}")).alias(f"maxPower_period_{n}"))
    return records.select(*out)


def consumption_quality(stored: DataFrame, zone: str = MADRID) -> DataFrame:
    """Per supply, type and local month: stored readings, estimated ones, missing values and negative values."""
    month = F.date_trunc("month", F.from_utc_timestamp("datetime", zone)).cast("date")
    v = F.col("consumptionKWh")
    return stored.groupBy("cups", "data_type", month.alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("obtainMethod") == "Estimada").alias("estimated"),
        F.count_if(v.isNull()).alias("missing_values"),
        F.count_if(v < 0).alias("negative_values"),
    )


def peak_power(records: DataFrame, periods: int = 6, zone: str = MADRID) -> DataFrame:
    """Highest power per supply, local year and tariff period, from the latest fetch of each monthly record.

    A record's periods become rows with times of their own; a period without a time or power gives none.
    """
    wide = [f"{field}_period_{n}" for n in range(1, periods + 1) for field in ("datetime", "maxPower")]
    stored = latest_per_key(records.select("cups", "datetime", "fetched_at", *wide), ["cups", "datetime"], ["fetched_at"])
    period = [
        F.struct(F.lit(n).alias("period"), F.col(f"datetime_period_{n}").alias("at"), F.col(f"maxPower_period_{n}").alias("power"))
        for n in range(1, periods + 1)
    ]
    values = stored.select("cups", F.inline(F.array(*period))).where("at IS NOT NULL AND power IS NOT NULL")
    # The greatest power, then the earliest time.
    best = F.max(F.struct("power", (-F.unix_micros("at")).alias("before")))
    year = F.year(F.from_utc_timestamp("at", zone)).alias("year")
    return (
        values.groupBy("cups", year, "period")
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("records"))
        .select("cups", "year", "period", F.col("_b.power").alias("peak"), F.timestamp_micros(-F.col("_b.before")).alias("peak_at"), "records")
    )


def tenant_energy(accounts: DataFrame, supplies: DataFrame, landed: DataFrame, zone: str = MADRID) -> DataFrame:
    """Monthly electricity use of each top-level organization over the supplies of its accounts.

    ``accounts`` (username, root_id, namespace) names the organizations above each account.  Readings are summed per
    supply and month first; these few rows then meet the distinct organizations of the supply, so that none counts
    twice however many listings, accounts or paths lead to it.
    """
    stored = latest_per_key(
        landed.select("cups", "datetime", "consumptionKWh", "obtainMethod", "run_id", "fetched_at"),
        ["cups", "datetime"],
        ["fetched_at", "run_id", "consumptionKWh", "obtainMethod"],
    )
    month = F.trunc(local_date("datetime", zone), "month").alias("month")
    monthly = stored.groupBy("cups", month).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("obtainMethod") == "Estimada").alias("estimated"),
        F.sum("consumptionKWh").alias("kwh"),
    )
    listed = supplies.select("cups", F.col("nif").alias("username")).distinct()
    owned = listed.join(accounts.select("username", "root_id", "namespace"), "username").drop("username").distinct()
    return (
        monthly.join(owned, "cups")
        .groupBy("root_id", "month")
        .agg(
            F.first("namespace").alias("namespace"),
            F.count(F.lit(1)).alias("supplies"),
            F.sum("readings").alias("readings"),
            F.sum("estimated").alias("estimated"),
            F.sum("kwh").alias("kwh"),
        )
    )


def restated_months(landed: DataFrame, reported_at: dt.datetime, zone: str = MADRID) -> DataFrame:
    """Months whose readings were added or changed since ``reported_at``, with their energy then and now.

    Both states of a reading, as reported and as of now, come from one aggregate over its fetches.  Only months that
    had ended by then, and had readings, can be restated.
    """
    order = F.struct("fetched_at", "run_id", "consumptionKWh", "obtainMethod")
    known = F.col("fetched_at") < F.lit(reported_at)
    readings = landed.groupBy("cups", "datetime").agg(
        F.max_by("consumptionKWh", order).alias("now"),
        F.max_by("consumptionKWh", F.when(known, order)).alias("then"),
        F.coalesce(F.bool_or(known), F.lit(False)).alias("reported"),
    )
    reported = F.col("reported")
    months = readings.groupBy("cups", F.trunc(local_date("datetime", zone), "month").alias("month")).agg(
        F.count_if(~reported).alias("added"),
        F.count_if(reported & ~F.col("now").eqNullSafe(F.col("then"))).alias("changed"),
        F.sum("then").alias("reported_kwh"),
        F.sum("now").alias("current_kwh"),
        F.count_if(reported).alias("_reported"),
    )
    first_open = F.trunc(local_date(F.lit(reported_at), zone), "month")
    restated = (F.col("month") < first_open) & (F.col("_reported") > 0) & (F.col("added") + F.col("changed") > 0)
    return months.where(restated).drop("_reported")
