"""Metering-provider entities: supplies enriched with their building."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_supplies(supplies: DataFrame, buildings: DataFrame, on: str = "id_centres_consum",
                    left_suffix: str = "supply", right_suffix: str = "building") -> DataFrame:
    """Left join supplies to buildings on ``on`` = buildings.id.

    The supply's ``id`` becomes ``dev_gem_id``; other names present on both
    sides get the suffixes appended with no separator.
    """
    sup = supplies.withColumnRenamed("id", "dev_gem_id")
    bld_cols = [c for c in buildings.columns if c != "id"]
    clash = (set(sup.columns) & set(bld_cols)) - {on}
    s = sup.select(*[F.col(c).alias(c + left_suffix if c in clash else c) for c in sup.columns])
    b = buildings.select(F.col("id").alias("_bid"), *[F.col(c).alias(c + right_suffix if c in clash else c) for c in bld_cols])
    return s.join(b, s[on] == b["_bid"], "left").drop("_bid")
