"""Incremental collection as data: which time ranges of which series still need fetching.

Validity ranges are cut into request chunks, the chunk ledger records how
many readings each chunk holds against how many it should, and the ledger
selects what a run fetches ('last': the newest chunk of each supply;
'repair': every incomplete chunk with attempts left).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridkeep.functions.dates import (
    MADRID,
    day_recurrence_dates,
    local_date,
    local_midnight_epoch,
    month_recurrence_dates,
    parse_slash_date,
    whole_months_between,
)
from gridkeep.functions.ordinals import with_ordinal
from gridkeep.operators.store import latest_per_key

LEDGER_KEYS = ["cups", "data_type", "chunk_key"]
REPAIR_ATTEMPTS = 6


@dataclass(frozen=True)
class SeriesType:
    """A provider data type: request step, how a complete chunk is counted, request code."""

    name: str
    months: int = 0
    days: int = 0
    count: str = "hourly"  # 'hourly', 'quarter_hourly' or 'monthly'
    measurement_type: str | None = None


# Request steps, completeness rules and request codes of the consumption provider.
SERIES_TYPES = {
    "data_1h": SeriesType("data_1h", months=2, count="hourly", measurement_type="0"),
    "data_15m": SeriesType("data_15m", days=15, count="quarter_hourly", measurement_type="1"),
    "max_power": SeriesType("max_power", months=6, count="monthly"),
}
READING_TYPES = ("data_1h", "data_15m")


def _types_column(names) -> Column:
    return F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t.name).alias("data_type"),
                    F.lit(t.months).alias("_months"),
                    F.lit(t.days).alias("_days"),
                )
                for t in (SERIES_TYPES[n] for n in names)
            ]
        )
    )


def listing_fault() -> Column:
    """Why a listing's validity dates cannot be read, or NULL; an open supply has no end date."""
    to = F.col("validDateTo")
    to_ok = to.isNull() | (to == "") | parse_slash_date(to).isNotNull()
    return F.when(parse_slash_date(F.col("validDateFrom")).isNull(), F.lit("bad_valid_from")).when(
        ~to_ok, F.lit("bad_valid_to")
    )


def validate_supplies(supplies: DataFrame) -> DataFrame:
    """Per listing row: whether its validity dates can be read, and why not."""
    return supplies.select("cups", "nif", "validDateFrom", "validDateTo", listing_fault().alias("reason")).select(
        "cups", "nif", "validDateFrom", "validDateTo", F.col("reason").isNull().alias("valid"), "reason"
    )


def valid_supplies(supplies: DataFrame) -> DataFrame:
    """The listings whose validity dates can be read."""
    return supplies.where(listing_fault().isNull())


def supply_validity(supplies: DataFrame, today: dt.date) -> DataFrame:
    """Start, end and ``finished`` per supply relative to ``today``; the horizon is today + 1 day.

    Repeated listings merge: the earliest start, and open if any listing is
    open; a finished supply ends at its latest end date.
    """
    horizon = F.date_add(F.lit(today), 1)
    to = parse_slash_date(F.col("validDateTo"))
    fin = to.isNotNull() & (to <= horizon)
    listings = supplies.select(
        "cups",
        parse_slash_date(F.col("validDateFrom")).alias("ini"),
        fin.alias("fin"),
        F.when(fin, to).otherwise(horizon).alias("end"),
    )
    per = listings.groupBy("cups").agg(
        F.min("ini").alias("date_ini"), F.bool_and("fin").alias("finished"), F.max("end").alias("_end")
    )
    return per.select(
        "cups", "date_ini", F.when(F.col("finished"), F.col("_end")).otherwise(horizon).alias("date_end"), "finished"
    )


def plan_chunks(validity: DataFrame, types=READING_TYPES) -> DataFrame:
    """Inclusive request chunks per supply and type following the provider's step rules.

    From ini = start while ini < range end: end = ini + step (clamped to the
    range end only for finished supplies), next ini = end + 1 day.  Month
    steps are folded as a recurrence so month-end clamping carries forward.
    """
    base = validity.where(F.col("date_ini").isNotNull()).select("cups", "date_ini", "date_end", "finished", _types_column(types).alias("_t"))
    base = base.select("cups", "date_ini", "date_end", "finished", "_t.*")
    starts = F.when(
        F.col("_months") > 0, month_recurrence_dates(F.col("date_ini"), F.col("date_end"), F.col("_months"))
    ).otherwise(day_recurrence_dates(F.col("date_ini"), F.col("date_end"), F.col("_days")))
    exploded = base.select("cups", "data_type", "date_end", "finished", "_months", "_days", F.posexplode(starts).alias("seq", "ini"))
    raw_end = F.when(F.col("_months") > 0, F.add_months("ini", F.col("_months"))).otherwise(F.date_add("ini", F.col("_days")))
    end = F.when(F.col("finished") & (raw_end > F.col("date_end")), F.col("date_end")).otherwise(raw_end)
    return exploded.select(
        "cups",
        "data_type",
        F.col("seq").cast("int"),
        F.concat_ws("~", F.col("ini").cast("string"), end.cast("string")).alias("chunk_key"),
        F.col("ini").alias("date_ini_block"),
        end.alias("date_end_block"),
    )


def expected_count(data_type: Column, ini: Column, end: Column, zone: str = MADRID) -> Column:
    """Readings of a complete chunk; the last date always counts as a whole standard day."""
    s = local_midnight_epoch(end, zone) - local_midnight_epoch(ini, zone)
    hourly = {t.name for t in SERIES_TYPES.values() if t.count == "hourly"}
    quarter = {t.name for t in SERIES_TYPES.values() if t.count == "quarter_hourly"}
    monthly = {t.name for t in SERIES_TYPES.values() if t.count == "monthly"}
    return (
        F.when(data_type.isin(*hourly), (s / 3600 + 24))
        .when(data_type.isin(*quarter), (s / 900 + 96))
        .when(data_type.isin(*monthly), whole_months_between(F.add_months(ini, -1), end))
        .cast("int")
    )


def expected_counts(ledger: DataFrame) -> DataFrame:
    """Expected readings of every ledger chunk beside the total the ledger recorded when it was planned."""
    return ledger.select(
        "cups",
        "data_type",
        "chunk_key",
        expected_count(F.col("data_type"), F.col("date_ini_block"), F.col("date_end_block")).alias("expected"),
        F.col("total").alias("stored_total"),
    )


def merge_ledger(ledger: DataFrame, planned: DataFrame) -> DataFrame:
    """Ledger plus every planned chunk it lacks (values 0, full retries, expected total).

    Known chunks are never altered or removed, so a closed supply keeps its
    older open chunk beside the new clamped one.  New chunks are numbered
    after the supply's known ones, in date order.
    """
    new = planned.join(ledger.select(*LEDGER_KEYS), LEDGER_KEYS, "left_anti")
    last_run = ledger.groupBy("cups").agg(F.max("planned_run").alias("_last"))
    new = new.join(last_run, "cups", "left").select(
        *LEDGER_KEYS,
        "date_ini_block",
        "date_end_block",
        F.lit(0).alias("values"),
        expected_count(F.col("data_type"), F.col("date_ini_block"), F.col("date_end_block")).alias("total"),
        F.lit(REPAIR_ATTEMPTS).alias("retries"),
        (F.coalesce(F.col("_last"), F.lit(-1)) + 1 + F.col("seq")).cast("bigint").alias("planned_run"),
        F.lit(True).alias("is_new"),
    )
    old = ledger.select(*ledger.columns, F.lit(False).alias("is_new"))
    return old.unionByName(new)


def newest_chunks(ledger: DataFrame) -> DataFrame:
    """The most recently planned chunk per (cups, data_type): highest planned_run, then later start."""
    return latest_per_key(ledger, ["cups", "data_type"], ["planned_run", "date_ini_block"])


def select_last_chunks(ledger: DataFrame, tomorrow: dt.date) -> DataFrame:
    """Newest chunk per supply and type, kept if it contains ``tomorrow``."""
    newest = newest_chunks(ledger)
    return newest.where((F.col("date_ini_block") <= F.lit(tomorrow)) & (F.lit(tomorrow) <= F.col("date_end_block")))


def select_repair_chunks(ledger: DataFrame) -> DataFrame:
    """Incomplete chunks with repair attempts left."""
    return ledger.where((F.col("values") < F.col("total")) & (F.col("retries") > 0))


def chunk_days(chunks: DataFrame) -> DataFrame:
    """One row per chunk and local day it covers (a chunk spans at most a few months)."""
    days = F.when(
        F.col("date_end_block") >= F.col("date_ini_block"), F.sequence("date_ini_block", "date_end_block")
    )
    return chunks.select(*LEDGER_KEYS, F.explode(days).alias("day"))


def records_in_chunks(chunks: DataFrame, records: DataFrame, zone: str = MADRID) -> DataFrame:
    """Each record once per chunk that its local date lies in, with the key of that chunk.

    Chunks meet records by supply, type and month.  Spark cannot tell how many months a chunk spans, so it would take
    the expanded chunks for a small table and collect them for a broadcast; the hint keeps them distributed.
    """
    first, last = F.trunc("date_ini_block", "month"), F.trunc("date_end_block", "month")
    months = F.when(
        F.col("date_end_block") >= F.col("date_ini_block"), F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    )
    spans = chunks.select(
        *LEDGER_KEYS, F.col("date_ini_block").alias("_ini"), F.col("date_end_block").alias("_end"), F.explode(months).alias("_month")
    )
    dated = records.withColumn("_day", local_date("datetime", zone)).withColumn("_month", F.trunc("_day", "month"))
    joined = spans.hint("merge").join(dated, ["cups", "data_type", "_month"])
    return joined.where(F.col("_day").between(F.col("_ini"), F.col("_end"))).drop("_month", "_day", "_ini", "_end")


def landed_counts(chunks: DataFrame, readings: DataFrame, zone: str = MADRID) -> DataFrame:
    """Distinct reading times per chunk whose local date lies in the chunk.

    Readings are first reduced to distinct times per (cups, data_type, day);
    chunks are expanded to their days, so the join is an equi-join on
    (cups, data_type, day) whose keys spread evenly even for very large
    supplies, and overlapping chunks each count their readings.
    """
    per_day = (
        readings.select("cups", "data_type", local_date("datetime", zone).alias("day"), "datetime")
        .groupBy("cups", "data_type", "day")
        .agg(F.count_distinct("datetime").alias("_n"))
    )
    joined = chunk_days(chunks).join(per_day, ["cups", "data_type", "day"], "left")
    counted = joined.groupBy(*LEDGER_KEYS).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("landed"))
    return chunks.join(counted, LEDGER_KEYS, "left").withColumn("landed", F.coalesce("landed", F.lit(0)).cast("bigint"))


def apply_fetch_outcomes(picked: DataFrame, readings: DataFrame, spend_retry: bool = True) -> DataFrame:
    """Picked chunks with values = readings received now (even if fewer) and, for repair, one retry spent."""
    counted = landed_counts(picked, readings)
    retries = (F.col("retries") - 1) if spend_retry else F.col("retries")
    return counted.withColumn("values", F.col("landed").cast("int")).withColumn("retries", retries.cast("int")).drop("landed")


def chunk_coverage(ledger: DataFrame, readings: DataFrame) -> DataFrame:
    """Landed against expected readings per ledger chunk."""
    counted = landed_counts(ledger.select(*LEDGER_KEYS, "date_ini_block", "date_end_block"), readings)
    expected = expected_count(F.col("data_type"), F.col("date_ini_block"), F.col("date_end_block"))
    return counted.select(
        *LEDGER_KEYS,
        expected.alias("expected"),
        "landed",
        F.greatest(expected - F.col("landed"), F.lit(0)).cast("bigint").alias("missing"),
        (F.col("landed") >= expected).alias("complete"),
    )


def build_requests(chunks: DataFrame, supplies: DataFrame) -> DataFrame:
    """One request per chunk with the supply's distributor, point type and the type's measurement code.

    A supply listed more than once is requested through the listing with the
    smallest nif.
    """
    listing = supplies.groupBy("cups").agg(
        F.min_by(F.struct("distributorCode", "pointType"), F.col("nif")).alias("_s")
    )
    code = F.lit(None).cast("string")
    for t in SERIES_TYPES.values():
        if t.measurement_type is not None:
            code = F.when(F.col("data_type") == t.name, F.lit(t.measurement_type)).otherwise(code)
    return chunks.join(listing, "cups", "inner").select(
        *LEDGER_KEYS,
        F.col("_s.distributorCode").alias("distributor_code"),
        F.col("date_ini_block").alias("start_date"),
        F.col("date_end_block").alias("end_date"),
        code.alias("measurement_type"),
        F.col("_s.pointType").cast("string").alias("point_type"),
    )


def assign_batches(supplies: DataFrame, size: int = 4) -> DataFrame:
    """Per account, supply i (ascending cups) goes to batch ceil(i / size); the first batch has one supply."""
    pairs = supplies.select("nif", "cups").distinct()
    numbered = with_ordinal(pairs, ["cups"], name="i", group_cols=["nif"])
    batch = F.ceil(F.col("i") / F.lit(size)).cast("int")
    return numbered.select(
        "nif",
        "cups",
        F.col("i").cast("int"),
        batch.alias("batch"),
        F.concat_ws("~", F.col("nif"), batch.cast("string")).alias("batch_key"),
    )


def latest_state(supplies: DataFrame, ledger: DataFrame, types=READING_TYPES) -> DataFrame:
    """Newest ledger state for every supply and type, or a blank row with ``has_state`` false."""
    keys = supplies.select("cups").distinct().select("cups", F.explode(F.array(*[F.lit(t) for t in types])).alias("data_type"))
    newest = newest_chunks(ledger.where(F.col("data_type").isin(*types)))
    return keys.join(newest, ["cups", "data_type"], "left").select(
        "cups",
        "data_type",
        F.col("chunk_key").isNotNull().alias("has_state"),
        "chunk_key",
        "date_ini_block",
        "date_end_block",
        "values",
        "total",
        "retries",
        "planned_run",
    )


def supply_completeness(coverage: DataFrame) -> DataFrame:
    """Per supply and type: chunks, complete chunks, readings expected, landed and missing."""
    return coverage.groupBy("cups", "data_type").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if("complete").alias("complete_chunks"),
        F.sum("expected").cast("bigint").alias("expected"),
        F.sum("landed").cast("bigint").alias("landed"),
        F.sum("missing").cast("bigint").alias("missing"),
    )


def request_details(chunks: DataFrame, supplies: DataFrame, size: int = 4) -> DataFrame:
    """Chunks with what a provider call needs: distributor, point type, measurement code and batch key.

    Every chunk is kept (a chunk whose supply is no longer listed gets NULL
    details); the batch key comes from the listing with the smallest nif, so
    each request belongs to exactly one account batch.
    """
    details = build_requests(chunks.select(*LEDGER_KEYS, "date_ini_block", "date_end_block"), supplies).drop(
        "start_date", "end_date"
    )
    first_nif = supplies.groupBy("cups").agg(F.min("nif").alias("nif"))
    batches = assign_batches(supplies, size).join(first_nif, ["nif", "cups"], "inner").select("cups", "batch_key")
    return chunks.join(details, LEDGER_KEYS, "left").join(batches, "cups", "left")
