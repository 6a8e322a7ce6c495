"""Text expressions used by the cleaning operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_last_char(c: Column) -> Column:
    """Text without its last character ('' stays '')."""
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - 1, F.lit(0)))


def strip_trailing_semicolon(c: Column) -> Column:
    """Remove one trailing ';'; an empty result is NULL."""
    return F.nullif(F.regexp_replace(c, ";$", ""), F.lit(""))


def hyphen_to_camel(c: Column) -> Column:
    """'multi-state-value' -> 'multiStateValue'; text without '-' is unchanged."""
    parts = F.split(c, "-")
    camel = F.array_join(
        F.transform(
            parts,
            lambda p, i: F.when(i == 0, p).otherwise(F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        ),
        "",
    )
    return F.when(c.contains("-"), camel).otherwise(c)


def lenient_int(c: Column) -> Column:
    """Integer text (optional sign, surrounding spaces) as INT, else NULL."""
    return F.when(c.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(c).try_cast("int"))


def lenient_decimal_number(c: Column) -> Column:
    """Text written as a '.'-decimal number as DOUBLE; commas, words, 'nan' and blanks give NULL."""
    pattern = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
    return F.when(c.rlike(pattern), F.trim(c).try_cast("double"))


def plain_decimal(c: Column) -> Column:
    """Text written as a plain decimal number (optional sign, digits, at most one '.') as DOUBLE, else NULL."""
    return F.nullif(F.regexp_extract(c, r"^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$", 1), F.lit("")).try_cast("double")


def decimal_text(c: Column) -> Column:
    """A DOUBLE as its shortest round-trip decimal text, never with an exponent; at least one digit follows the point."""
    text = c.cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    size = F.length(digits)
    large = F.when(size > power + 1, F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, size)))
    large = large.otherwise(F.concat(F.rpad(digits, power + 1, "0"), F.lit(".0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(text.contains("E"), F.concat(sign, F.when(power >= 0, large).otherwise(small))).otherwise(text)


def iso_date(c: Column) -> Column:
    """Text written yyyy-MM-dd as a date, else NULL."""
    return F.try_to_date(F.nullif(F.regexp_extract(c, r"^\s*(\d{4}-\d{2}-\d{2})\s*$", 1), F.lit("")), "yyyy-MM-dd")


def join_key(*parts: Column) -> Column:
    """Row key of parts joined by '~'; a NULL part is an empty string."""
    return F.concat_ws("~", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
