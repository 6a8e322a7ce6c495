"""Weather observations: per-variable current values and collection cursors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridkeep.functions.dates import MADRID, local_date
from gridkeep.functions.geo import position_id, round_coordinate
from gridkeep.functions.text import plain_decimal
from gridkeep.operators.gaps import missing_runs
from gridkeep.operators.store import latest_per_key

STORED_VARIABLES = ("temperature", "humidity", "pressure", "windSpeed")
COLLECTION_START = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def with_station_id(weather: DataFrame) -> DataFrame:
    """Adds ``station_id`` 'lat~lon' from the row's coordinates rounded to three decimals."""
    lat = round_coordinate(F.col("latitude"))
    lon = round_coordinate(F.col("longitude"))
    return weather.withColumn("station_id", F.when(lat.isNotNull() & lon.isNotNull(), position_id(lat, lon)))


def weather_values(weather: DataFrame) -> DataFrame:
    """One row per fetched value: station_id, ts, fetched_at, run_id, variable, value."""
    return with_station_id(weather).select(
        "station_id", "ts", "fetched_at", "run_id", F.explode("extra").alias("variable", "value")
    )


def latest_values(values: DataFrame) -> DataFrame:
    """The latest write per (station_id, ts, variable).  A variable missing from a newer fetch keeps its older value."""
    columns = ["station_id", "ts", "variable", "value", "fetched_at", "run_id"]
    return latest_per_key(values.select(*columns), columns[:3], ["fetched_at", "run_id", "value"])


def weather_cells(weather: DataFrame) -> DataFrame:
    """Current value per (station_id, ts, variable)."""
    return latest_values(weather_values(weather)).select("station_id", "ts", "variable", "value")


def upsert_weather_rows(weather: DataFrame, variables=STORED_VARIABLES) -> DataFrame:
    """One row per (station_id, ts) with the current value of each listed variable (last write per cell)."""
    w = with_station_id(weather)
    order = F.struct("fetched_at", "run_id")
    aggs = [
        F.max_by(F.col("extra")[v], F.when(F.map_contains_key("extra", v), order)).alias(v) for v in variables
    ]
    rows = w.groupBy("station_id", "ts").agg(*aggs)
    key = F.concat_ws("~", F.col("station_id"), F.unix_seconds("ts").cast("string"))
    return rows.select(key.alias("row_key"), "station_id", "ts", *variables)


def request_starts(grid: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """(station_id, date_ini): where each position resumes, its cursor or else the start of the collection."""
    starts, first = grid.select("station_id"), F.lit(COLLECTION_START)
    if previous is None:
        return starts.withColumn("date_ini", first)
    last = previous.select("station_id", F.col("date_end").alias("_last"))
    return starts.join(last, "station_id", "left").select("station_id", F.coalesce("_last", first).alias("date_ini"))


def station_cursors(grid: DataFrame, weather: DataFrame, now: dt.datetime, previous: DataFrame | None = None) -> DataFrame:
    """Per position: request start (cursor or the collection start) and the greatest fetched time.

    Fetched rows are those of the position with start <= ts <= now + 1 day.
    """
    starts = grid.select("station_id")
    if previous is not None:
        starts = starts.join(previous.select("station_id", F.col("date_end").alias("_prev")), "station_id", "left")
        start = F.coalesce(F.col("_prev"), F.lit(COLLECTION_START))
    else:
        start = F.lit(COLLECTION_START)
    starts = starts.withColumn("date_ini", start)
    obs = with_station_id(weather).select("station_id", "ts")
    fetched = obs.join(starts, "station_id", "inner").where(
        (F.col("ts") >= F.col("date_ini")) & (F.col("ts") <= F.lit(now + dt.timedelta(days=1)))
    )
    latest = fetched.groupBy("station_id").agg(F.max("ts").alias("_latest"))
    # A position without new rows keeps its cursor.
    kept = F.col("_prev") if previous is not None else F.lit(None).cast("timestamp")
    return starts.join(latest, "station_id", "left").select(
        "station_id", "date_ini", F.coalesce("_latest", kept).alias("date_end")
    )


def weather_gaps(weather: DataFrame) -> DataFrame:
    """Missing hourly observations per position between its first and last observed hour."""
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("slot")
    observed = with_station_id(weather).where(F.col("station_id").isNotNull()).select("station_id", hour).distinct()
    return missing_runs(observed, ["station_id"]).select(
        "station_id",
        F.timestamp_seconds(F.col("first_missing") * 3600).alias("gap_start"),
        F.timestamp_seconds(F.col("last_missing") * 3600).alias("gap_end"),
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_hours"),
    )


def daily_temperatures(values: DataFrame, zone: str = MADRID) -> DataFrame:
    """Usable temperatures per position and local day: station_id, day, hours and their mean, least and greatest.

    ``values`` are stored cells; text that isn't a decimal number is not usable.
    """
    own = values.where(F.col("variable") == "temperature").select("station_id", local_date("ts", zone).alias("day"), plain_decimal(F.col("value")).alias("t"))
    return own.where(F.col("t").isNotNull()).groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("t").alias("mean_temperature"),
        F.min("t").alias("min_temperature"),
        F.max("t").alias("max_temperature"),
    )
