"""Sensor polling outcomes: stored readings and visit logs.

The landed outcome table has one row per polling visit and point:
``visit_id, building_id, building_name, date, connected, seq, device_name,
device_id, device_type, read_ok, value, description``.  A visit whose
connection failed has one row with NULL point fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_SCHEMA = (
    "`visit_id` STRING, `building_id` STRING, `building_name` STRING, `date` TIMESTAMP, `connected` BOOLEAN, "
    "`seq` INT, `device_name` STRING, `device_id` INT, `device_type` STRING, `read_ok` BOOLEAN, `value` STRING, "
    "`description` STRING"
)


def poll_readings(outcomes: DataFrame) -> DataFrame:
    """Each successful read as a stored reading keyed building~device~epoch; failed reads give no row."""
    ok = outcomes.where(F.col("connected") & F.col("read_ok"))
    epoch = F.unix_micros("date") / F.lit(1_000_000)
    epoch_text = F.when(epoch == F.floor(epoch), F.floor(epoch).cast("string")).otherwise(epoch.cast("decimal(20,6)").cast("string"))
    return ok.select(
        F.concat_ws("~", "building_id", "device_name", epoch_text).alias("row_key"),
        F.col("building_id").alias("building"),
        F.col("device_name").alias("device"),
        epoch.cast("double").alias("timestamp"),
        "value",
        F.col("device_type").alias("type"),
        "description",
        F.col("device_id").alias("object_id"),
    )


def point_reads(landed: DataFrame) -> DataFrame:
    """The point reads among landed outcomes, each once; row -1 of a visit reports its connection."""
    reads = landed.where(F.col("point_no") >= 0).dropDuplicates(["visit_id", "point_no"])
    return reads.withColumns(
        {"connected": F.lit(True), "seq": F.col("point_no"), "read_ok": F.col("successful"), "description": F.lit(None).cast("string")}
    )


def poll_log(outcomes: DataFrame) -> DataFrame:
    """One log row per visit with its per-point outcomes in polling order; a failed visit has an empty list.

    A visit's list is bounded by its building's point catalog.
    """
    point = F.when(
        F.col("seq").isNotNull(),
        F.struct(
            F.col("seq"),
            F.struct(
                F.col("device_name"), F.col("device_id"), F.col("device_type"), F.col("read_ok").alias("successful")
            ).alias("p"),
        ),
    )
    visits = outcomes.groupBy("visit_id", "building_id", "building_name", "date", "connected").agg(
        F.array_sort(F.collect_list(point)).alias("_pts")
    )
    return visits.select(
        "visit_id",
        "building_id",
        "building_name",
        "date",
        F.col("connected").alias("successful"),
        F.when(F.col("connected"), F.transform("_pts", lambda s: s["p"])).otherwise(
            F.array().cast("array<struct<device_name:string,device_id:int,device_type:string,successful:boolean>>")
        ).alias("devices_logs"),
    )


def outcomes_from_logs(poll_logs: DataFrame) -> DataFrame:
    """Landed outcome rows recovered from stored visit logs (a repeated identical log is one visit)."""
    visit = F.sha2(
        F.concat_ws("|", "building_id", F.col("date").cast("string"), F.col("successful").cast("string"), F.to_json("devices_logs")), 256
    )
    base = poll_logs.select(visit.alias("visit_id"), "building_id", "building_name", "date", F.col("successful").alias("connected"), "devices_logs")
    base = base.dropDuplicates(["visit_id"])
    exploded = base.select("*", F.posexplode_outer("devices_logs").alias("seq", "d"))
    return exploded.select(
        "visit_id",
        "building_id",
        "building_name",
        "date",
        "connected",
        F.col("seq").cast("int"),
        F.col("d.device_name").alias("device_name"),
        F.col("d.device_id").alias("device_id"),
        F.col("d.device_type").alias("device_type"),
        F.col("d.successful").alias("read_ok"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("string").alias("description"),
    )
