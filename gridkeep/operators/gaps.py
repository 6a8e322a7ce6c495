"""Runs of missing slots in long series, found without ordering a whole series in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_runs(present: DataFrame, keys: Sequence[str], per_slice: int = 4096) -> DataFrame:
    """Maximal runs of whole numbers missing between a series' slots: keys, first_missing, last_missing.

    ``present`` holds the keys and a whole number ``slot``, each at most once.  Slots are compared with their
    successors inside slices of ``per_slice`` slots; the ends of the slices, two numbers each, are compared after that.
    """
    sliced = present.select(*keys, "slot", F.floor(F.col("slot") / per_slice).alias("slice"))
    inside = Window.partitionBy(*keys, "slice").orderBy("slot")
    inner = sliced.select(*keys, "slot", F.lead("slot").over(inside).alias("next"))
    ends = sliced.groupBy(*keys, "slice").agg(F.min("slot").alias("first"), F.max("slot").alias("slot"))
    outer = ends.select(*keys, "slot", F.lead("first").over(Window.partitionBy(*keys).orderBy("slice")).alias("next"))
    pairs = inner.unionByName(outer).where(F.col("next") - F.col("slot") > 1)
    return pairs.select(*keys, (F.col("slot") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing"))
