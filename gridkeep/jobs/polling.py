"""Readings and visit logs derived from landed polling outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridkeep.operators import polling as pl
from gridkeep.session import ensure_utc
from gridkeep.tables import read_table


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return pl.outcomes_from_logs(read_table(spark, tables_dir, "poll_logs"))


def poll_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful point read of landed polling visits as a reading under building~device~timestamp."""
    return pl.poll_readings(pl.point_reads(read_table(spark, tables_dir, "poll_outcomes")))


def poll_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log row per visit with its ordered per-point outcomes."""
    return pl.poll_log(_outcomes(spark, tables_dir))
