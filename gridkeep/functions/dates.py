"""Calendar expressions: lenient date parsing, month recurrences and zone-aware counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MADRID = "Europe/Madrid"


def parse_slash_date(col: Column | str) -> Column:
    """``yyyy/M/d`` text (one- or two-digit month and day) as a date, NULL when unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$"), F.try_to_date(c, "yyyy/M/d"))


def local_date(ts: Column | str, zone: str = MADRID) -> Column:
    """Calendar date of a UTC instant in the given zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(c, zone))


def local_midnight_epoch(day: Column | str, zone: str = MADRID) -> Column:
    """Epoch seconds of local midnight of a date in the given zone."""
    c = F.col(day) if isinstance(day, str) else day
    return F.unix_seconds(F.to_utc_timestamp(c.cast("timestamp"), zone))


def whole_months_between(start: Column, end: Column) -> Column:
    """Largest m with add_months(start, m) <= end (month-end clamped), for start <= end."""
    diff = (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    return F.when(F.add_months(start, diff) > end, diff - 1).otherwise(diff)


def month_recurrence_dates(start: Column, stop: Column, months: Column | int) -> Column:
    """Array of chunk starts d0 = start, d(k+1) = add_months(d(k), months) + 1 day, all < stop.

    Each step carries the month-end clamping of the previous one, which a
    plain ``sequence`` with a month interval does not.  The fold length is
    bounded by the range length (every step advances at least 28 days per
    month plus one day).
    """
    m = F.lit(months) if isinstance(months, int) else months
    bound = F.greatest(F.floor(F.datediff(stop, start) / (m * 28 + 1)).cast("int") + 2, F.lit(1))
    folded = F.aggregate(
        F.sequence(F.lit(1), bound),
        F.array(start),
        lambda acc, _: F.concat(acc, F.array(F.date_add(F.add_months(F.element_at(acc, -1), m), 1))),
    )
    return F.filter(folded, lambda d: d < stop)


def day_recurrence_dates(start: Column, stop: Column, days: Column | int) -> Column:
    """Chunk starts for a fixed day step: start + k * (days + 1), all < stop."""
    d = F.lit(days) if isinstance(days, int) else days
    count = F.ceil(F.datediff(stop, start) / (d + 1)).cast("int")
    return F.when(start < stop, F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.date_add(start, k * (d + 1))))


def timestamp_month_recurrence(start: Column, stop: Column, months: int) -> Column:
    """Array of window starts t0 = start, t(k+1) = (t(k) + months) + 1 day, all < stop, on timestamps."""
    bound = F.greatest(
        F.floor((F.unix_seconds(stop) - F.unix_seconds(start)) / F.lit(86400 * (28 * months + 1))).cast("int") + 2,
        F.lit(1),
    )
    folded = F.aggregate(
        F.sequence(F.lit(1), bound),
        F.array(start),
        lambda acc, _: F.concat(
            acc,
            F.array(F.timestamp_add("DAY", F.lit(1), F.timestamp_add("MONTH", F.lit(months), F.element_at(acc, -1)))),
        ),
    )
    return F.filter(folded, lambda t: t < stop)
