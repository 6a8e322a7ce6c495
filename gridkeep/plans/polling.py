"""Sensor polling run: per VPN lane, visit each gateway, read every catalog point of its building.

Connecting to a gateway and reading BACnet points is site networking, so the
run takes a ``poll`` function: ``poll(gateway: dict, points: pandas.DataFrame)
-> (connected: bool, results: list of (read_ok, value))``, called once per
gateway inside ``applyInPandas``.  Rows are first hash-partitioned on the lane
into ``lanes`` partitions, which already satisfies the per-gateway grouping,
so each task visits the gateways of its lanes one after another: at most
``lanes`` VPN sessions are open at a time, and a task holds one gateway's
points at a time.  Any exception while connecting is a failed visit, never a
failed run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridkeep.operators.polling import OUTCOME_SCHEMA, poll_log, poll_readings
from gridkeep.session import ship_by_value


def poll_gateways(work_list: DataFrame, poll: Callable, when: dt.datetime, building_names: DataFrame | None = None,
                  lanes: int = 5) -> DataFrame:
    """Outcome rows for one polling run over a work list (lane, publicId, building_id, ..., points)."""
    stamp = pd.Timestamp(when)
    names = ["visit_id", "building_id", "building_name", "date", "connected", "seq", "device_name", "device_id",
             "device_type", "read_ok", "value", "description"]

    def visit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["file", "row_no"])
        first = pdf.iloc[0]
        gateway = {k: first[k] for k in ("lane", "publicId", "building_id", "bacnet_ip", "vpn_address")}
        visit_id = f"{first['publicId']}@{stamp.isoformat()}"
        try:
            connected, results = poll(gateway, pdf)
        except Exception:
            connected, results = False, []
        name = first.get("building_name")
        if not connected:
            return pd.DataFrame([[visit_id, first["building_id"], name, stamp, False] + [None] * 7], columns=names)
        # A point that the reader gave no result for counts as a failed read.
        results = [*results, *[(False, None)] * (len(pdf) - len(results))]
        rows = []
        for seq, ((_, point), (ok, value)) in enumerate(zip(pdf.iterrows(), results)):
            rows.append([visit_id, first["building_id"], name, stamp, True, seq, point["name"], point["object_id"],
                         point["type"], bool(ok), value, None])
        return pd.DataFrame(rows, columns=names)

    ship_by_value(poll, poll_gateways)
    listed = work_list
    if building_names is not None:
        listed = listed.join(building_names, "building_id", "left")
    else:
        listed = listed.withColumn("building_name", F.lit(None).cast("string"))
    return listed.repartition(lanes, "lane").groupBy("lane", "publicId").applyInPandas(visit, OUTCOME_SCHEMA)


def sensor_poll(work_list: DataFrame, poll: Callable, when: dt.datetime, readings_path: str, logs_path: str,
                building_names: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Poll, land the outcomes once, then append readings and visit logs derived from them."""
    from gridkeep.operators.store import new_attempt

    outcomes_path = readings_path.rstrip("/") + f"_outcomes/attempt={new_attempt()}"
    poll_gateways(work_list, poll, when, building_names).write.parquet(outcomes_path)
    outcomes = work_list.sparkSession.read.schema(OUTCOME_SCHEMA).parquet(outcomes_path)
    poll_readings(outcomes).write.mode("append").parquet(readings_path)
    poll_log(outcomes).write.mode("append").parquet(logs_path)
    spark = work_list.sparkSession
    return spark.read.parquet(readings_path), spark.read.parquet(logs_path)
