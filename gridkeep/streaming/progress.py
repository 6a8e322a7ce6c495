"""Running stream aggregates: series progress, polling loss rate and 15-minute sensor means.

All of them merge from parts: each micro-batch writes one part per key
that it saw, and the parts of closed spans are folded into one row per key.  So
the stream holds no state between batches, however many keys there are, and a
late row counts like any other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.operators import store
from gridkeep.operators.readings import decode_readings, key_parts
from gridkeep.operators.reports import quarter_hour
from gridkeep.streaming import common
from gridkeep.streaming.common import read_batches, run_available, write_batch_once


@dataclass(frozen=True)
class RunningAggregate:
    """Per key, columns that merge from parts: ``merges`` names each with the aggregate that joins two of its values."""

    schema: str
    keys: tuple[str, ...]
    merges: dict[str, Callable[[str], Column]]

    def _merged(self, spark: SparkSession, root: str, before: int | None = None) -> tuple[int, DataFrame | None]:
        """The last folded batch, and the fold merged with the parts of later batches (those below ``before``)."""
        folded = store.read_current(spark, f"{root}/_folded")
        upto = -1 if folded is None else folded.agg(F.coalesce(F.max("upto_batch"), F.lit(-1))).first()[0]
        parts = read_batches(spark, root, self.schema, upto)
        if parts is not None and before is not None:
            parts = parts.where(F.col("batch") < before)
        both = [x.select(*self.keys, *self.merges) for x in (folded, parts) if x is not None]
        if not both:
            return upto, None
        rows = both[0] if len(both) == 1 else both[0].unionByName(both[1])
        return upto, rows.groupBy(*self.keys).agg(*(merge(c).alias(c) for c, merge in self.merges.items()))

    def fold(self, spark: SparkSession, root: str, before: int) -> None:
        """Folds the parts of all batches below ``before``.  Rows and the batch that they reach are committed as one."""
        upto, merged = self._merged(spark, root, before)
        if merged is not None and upto < before - 1:
            store.write_version(merged.withColumn("upto_batch", F.lit(before - 1).cast("bigint")), f"{root}/_folded")

    def run(self, stream: DataFrame, part: Callable[[DataFrame, int], DataFrame], root: str, checkpoint: str) -> None:
        """Writes the ``part`` of every available micro-batch, and folds each span of batches once it is closed."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            if batch_id and batch_id % common.SPAN == 0:
                self.fold(batch.sparkSession, root, batch_id)
            write_batch_once(part(batch, batch_id), root, batch_id)

        run_available(stream, handle, checkpoint)

    def current(self, spark: SparkSession, root: str) -> DataFrame | None:
        """The current row of each key, or None before the first batch."""
        return self._merged(spark, root)[1]


# Metering series ranges ------------------------------------------------------

PROGRESS = RunningAggregate(
    "`device` STRING, `frequency` STRING, `first` TIMESTAMP, `last` TIMESTAMP, `rows` BIGINT, `last_fetch` TIMESTAMP",
    ("device", "frequency"),
    {"first": F.min, "last": F.max, "rows": F.sum, "last_fetch": F.max},
)


def series_progress_stream(metering: DataFrame, root: str, checkpoint: str) -> None:
    """Running first/last time, row count and last fetch per metering series."""

    def part(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("device", "frequency").agg(
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
            F.count(F.lit(1)).alias("rows"),
            F.max("fetched_at").alias("last_fetch"),
        )

    PROGRESS.run(metering, part, root, checkpoint)


def series_progress(spark: SparkSession, root: str) -> DataFrame:
    """Current progress per series."""
    return PROGRESS.current(spark, root)


# Polling loss rate -------------------------------------------------------

LOSSES = RunningAggregate(
    "`building_name` STRING, `day` DATE, `polls` BIGINT, `failed` BIGINT",
    ("building_name", "day"),
    {"polls": F.sum, "failed": F.sum},
)


def loss_rate_stream(poll_logs: DataFrame, root: str, checkpoint: str) -> None:
    """Running visit and failure counts per building name and UTC day."""

    def part(batch: DataFrame, batch_id: int) -> DataFrame:
        named = batch.where(F.col("building_name").isNotNull())
        return named.groupBy("building_name", F.to_date("date").alias("day")).agg(
            F.count(F.lit(1)).alias("polls"), F.count_if(~F.col("successful")).alias("failed")
        )

    LOSSES.run(poll_logs, part, root, checkpoint)


def loss_rate(spark: SparkSession, root: str) -> DataFrame:
    """Current counts per building and day with the loss rate in percent (half to even)."""
    return LOSSES.current(spark, root).select(
        "building_name", "day", "polls", "failed", F.bround(F.lit(100.0) * F.col("failed") / F.col("polls"), 2).alias("loss_rate")
    )


# 15-minute sensor means --------------------------------------------------

READINGS = RunningAggregate(
    "`row_key` STRING, `value_num` DOUBLE, `seen` BIGINT",
    ("row_key",),
    {"value_num": lambda c: F.min_by(c, "seen"), "seen": F.min},
)


def resample_stream(readings: DataFrame, root: str, checkpoint: str) -> None:
    """The readings' values, one per row key: a key counts once, with the value of the first batch that brings it."""

    def part(batch: DataFrame, batch_id: int) -> DataFrame:
        return decode_readings(batch).groupBy("row_key").agg(
            F.first("value_num").alias("value_num"), F.lit(batch_id).cast("bigint").alias("seen")
        )

    READINGS.run(readings, part, root, checkpoint)


def resampled(spark: SparkSession, root: str) -> DataFrame:
    """Current 15-minute means per bucket; a bucket without a numeric value has none."""
    readings = READINGS.current(spark, root).select(*key_parts(), "value_num")
    return readings.groupBy("building", "device", quarter_hour().alias("bucket_start")).agg(
        F.count("value_num").alias("n"), F.avg("value_num").alias("mean_value")
    )
