"""Stretches in which a building could not be reached for polling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connection_outages(poll_logs: DataFrame, slice_unit: str = "month") -> DataFrame:
    """Longest runs of failed attempts per building: started, last_failed, restored (NULL while it lasts), attempts.

    Visits of a building at one time are one attempt, which worked if any of them did.  A building's history is cut
    into time slices.  Each slice closes its inner runs by itself and hands on at most two open ones: the failures
    before its first success and those after its last.  Open runs between the same two successes are then merged, so
    a long history never has to lie in one task.
    """
    attempts = poll_logs.groupBy("building_id", "date").agg(F.bool_or("successful").alias("worked"))
    attempts = attempts.withColumn("slice", F.date_trunc(slice_unit, "date"))
    success = F.when(F.col("worked"), F.col("date"))
    failure = F.when(~F.col("worked"), F.col("date"))
    earlier = Window.partitionBy("building_id", "slice").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    # A run is what follows one success (NULL: the start of the slice), up to the next success.
    runs = (
        attempts.withColumn("since", F.max(success).over(earlier))
        .groupBy("building_id", "slice", "since")
        .agg(
            F.min(failure).alias("started"),
            F.max(failure).alias("last_failed"),
            F.max(success).alias("restored"),
            F.count(failure).alias("attempts"),
        )
    )
    inner = F.col("since").isNotNull() & F.col("restored").isNotNull()
    # A slice's first run is open on the left; if it ends in a success, whatever was open before ends there.
    before = Window.partitionBy("building_id").orderBy("slice", F.asc_nulls_first("since")).rowsBetween(Window.unboundedPreceding, -1)
    merged = (
        runs.where(~inner)
        .withColumn("run", F.count("restored").over(before))
        .groupBy("building_id", "run")
        .agg(
            F.min("started").alias("started"),
            F.max("last_failed").alias("last_failed"),
            F.max("restored").alias("restored"),
            F.sum("attempts").alias("attempts"),
        )
    )
    columns = ["building_id", "started", "last_failed", "restored", "attempts"]
    return runs.where(inner).select(*columns).unionByName(merged.select(*columns)).where(F.col("attempts") > 0)
