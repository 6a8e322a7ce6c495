"""Consuming envelopes: unpack records and upsert them by row key.

Each micro-batch writes its records reduced to the latest fetch per row key
(one delta folder per batch id).  The stored table is the latest fetch per
key over all deltas, so delivery order, repeated envelopes and replays all
converge to the same rows.  ``compact`` folds the deltas into a base that is
partitioned by month, and rewrites only the months that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.operators import store
from gridkeep.operators.consumption import STORED_COLUMNS, stored_readings
from gridkeep.operators.partitioned_store import read_store
from gridkeep.plans.collection import CONSUMPTION_STORE_SCHEMA, store_consumption
from gridkeep.streaming.common import read_batches, run_available, write_batch_once

RECORD_FIELDS = "`cups` STRING, `datetime` TIMESTAMP, `consumptionKWh` DOUBLE, `obtainMethod` STRING, `data_type` STRING, `run_id` STRING, `fetched_at` TIMESTAMP"
ENVELOPE_SCHEMA = (
    "`run_id` STRING, `cups` STRING, `data_type` STRING, `namespace` STRING, `collection_type` STRING, `source` STRING, "
    "`message_part` STRING, `n_records` INT, `row_keys` ARRAY<STRING>, "
    f"`data` ARRAY<STRUCT<{RECORD_FIELDS.replace(' STRING', ': STRING').replace(' TIMESTAMP', ': TIMESTAMP').replace(' DOUBLE', ': DOUBLE')}>>"
)
DELTA_SCHEMA = (
    "`row_key` STRING, `cups` STRING, `timestamp` BIGINT, `datetime` TIMESTAMP, `consumptionKWh` DOUBLE, "
    "`obtainMethod` STRING, `data_type` STRING, `fetched_at` TIMESTAMP, `run_id` STRING"
)


def unpack(envelopes: DataFrame) -> DataFrame:
    """The records carried by a batch of envelopes."""
    return envelopes.select(F.explode("data").alias("r")).select("r.*")


def store_stream(envelopes: DataFrame, store_root: str, checkpoint: str) -> None:
    """Consume envelopes; each micro-batch writes its records reduced to the latest fetch per row key."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(stored_readings(unpack(batch)), store_root, batch_id)

    run_available(envelopes, handle, checkpoint)


_RECORD_COLS = ["cups", "datetime", "consumptionKWh", "obtainMethod", "data_type", "run_id", "fetched_at"]


def _folded(spark: SparkSession, store_root: str) -> int:
    """The last batch that the base holds, or -1."""
    folds = store.read_current(spark, f"{store_root}/_folds")
    return -1 if folds is None else folds.first()["upto_batch"]


def stored(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored table: latest fetch per (cups, datetime) over the base and all later batch deltas."""
    base = read_store(spark, f"{store_root}/_base", CONSUMPTION_STORE_SCHEMA, ["data_type", "month"])
    deltas = read_batches(spark, store_root, DELTA_SCHEMA, _folded(spark, store_root))
    parts = [x.select(*_RECORD_COLS) for x in (base, deltas) if x is not None]
    if not parts:
        return spark.createDataFrame([], DELTA_SCHEMA).select(*STORED_COLUMNS)
    records = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return stored_readings(records).select(*STORED_COLUMNS)


def compact(spark: SparkSession, store_root: str) -> None:
    """Merge the deltas since the last compaction into the months of the base that they touch.

    A run that stops between the merge and the note of how far it went merges
    the same deltas again, which changes nothing.  Deltas are kept.
    """
    deltas = read_batches(spark, store_root, DELTA_SCHEMA, _folded(spark, store_root))
    upto = None if deltas is None else deltas.agg(F.max("batch")).first()[0]
    if upto is None:
        return
    store_consumption(deltas.where(F.col("batch") <= upto), f"{store_root}/_base")
    store.write_version(spark.createDataFrame([(upto,)], "`upto_batch` BIGINT"), f"{store_root}/_folds")
