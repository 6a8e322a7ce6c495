"""Coordinate rounding for weather positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_coordinate(c: Column) -> Column:
    """Decimal text rounded half away from zero to 3 places, as DECIMAL(7,3); NULL if unreadable."""
    exact = F.when(c.rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"), F.trim(c).try_cast("decimal(38,18)"))
    return F.round(exact, 3).try_cast("decimal(7,3)")


def position_id(lat: Column, lon: Column) -> Column:
    """'lat~lon' with exactly three decimals each."""
    return F.concat_ws("~", lat.cast("string"), lon.cast("string"))
