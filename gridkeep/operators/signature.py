"""Energy signatures: how a supply's daily electricity use follows the outdoor temperature.

Use is modelled as a base load, plus so much for each degree below a balance
temperature and so much for each degree above it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridkeep.functions.dates import MADRID, local_date
from gridkeep.operators.consumption import STEP_SECONDS

#: Days that a balance temperature needs on either side.
SIDE_DAYS = 5
#: Errors below this are those of the arithmetic.
NO_ERROR = 1e-6


def complete_days(stored: DataFrame, zone: str = MADRID) -> DataFrame:
    """Energy per supply, type and local day with a value in every slot: cups, data_type, day, kwh.

    Days on which the clock changes have an hour less or more.
    """
    step = F.coalesce(*(F.when(F.col("data_type") == t, F.lit(s)) for t, s in STEP_SECONDS.items()))
    on_slot = F.col("consumptionKWh").isNotNull() & (F.unix_micros("datetime") % (step.cast("bigint") * 1_000_000) == 0)
    days = stored.groupBy("cups", "data_type", local_date("datetime", zone).alias("day")).agg(
        F.sum("consumptionKWh").alias("kwh"), F.count_if(on_slot).alias("slots")
    )
    midnight = [F.unix_seconds(F.to_utc_timestamp(d.cast("timestamp"), zone)) for d in (F.col("day"), F.date_add("day", 1))]
    return days.where(F.col("slots") * step == midnight[1] - midnight[0]).select("cups", "data_type", "day", "kwh")


def supply_temperatures(supplies: DataFrame, positions: DataFrame, temperatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cups, near) and (near, day, temperature): the positions near each supply and their mean temperature by day.

    ``positions`` (username, station_id) are those around an account's buildings.  Many supplies share the same few
    positions, so means are taken once per set of positions and not per supply.
    """
    listed = supplies.select("cups", F.col("nif").alias("username")).distinct()
    near = listed.join(positions, "username").groupBy("cups").agg(F.sort_array(F.collect_set("station_id")).alias("near"))
    sets = near.select("near").distinct().select("near", F.explode("near").alias("station_id"))
    means = sets.join(temperatures, "station_id").groupBy("near", "day").agg(F.avg("mean_temperature").alias("temperature"))
    return near, means


def best_signature(temperature: np.ndarray, kwh: np.ndarray) -> tuple[int, float, float, float, float] | None:
    """Balance, base, heating, cooling and error of the model with the least error, the lowest balance among equals.

    None where no whole degree has enough colder and warmer days.
    """
    if len(kwh) < 2 * SIDE_DAYS:
        return None
    by_degree = np.sort(temperature)
    lowest, highest = int(np.floor(by_degree[SIDE_DAYS - 1])) + 1, int(np.ceil(by_degree[-SIDE_DAYS])) - 1
    best = None
    for balance in range(lowest, highest + 1):
        terms = np.column_stack([np.ones(len(kwh)), np.maximum(0, balance - temperature), np.maximum(0, temperature - balance)])
        factors = np.linalg.lstsq(terms, kwh, rcond=None)[0]
        rmse = float(np.sqrt(np.mean((terms @ factors - kwh) ** 2)))
        rmse = 0.0 if rmse < NO_ERROR else rmse
        if best is None or rmse < best[-1] * (1 - 1e-12):
            best = (balance, *map(float, factors), rmse)
    return best


def energy_signature(stored: DataFrame, supplies: DataFrame, positions: DataFrame, temperatures: DataFrame) -> DataFrame:
    """One row per series with complete days of known temperature: cups, data_type, days, balance, base, heating, cooling, rmse.

    A series has one row per day by then, so a model's group stays small however many readings are behind it.
    """
    near, means = supply_temperatures(supplies, positions, temperatures)
    days = complete_days(stored).join(near, "cups").join(means, ["near", "day"]).select("cups", "data_type", "temperature", "kwh")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        found = best_signature(rows["temperature"].to_numpy(), rows["kwh"].to_numpy()) or (None,) * 5
        return pd.DataFrame([(rows["cups"].iloc[0], rows["data_type"].iloc[0], len(rows), *found)])

    return days.groupBy("cups", "data_type").applyInPandas(
        fit, "cups string, data_type string, days bigint, balance int, base double, heating double, cooling double, rmse double"
    )
