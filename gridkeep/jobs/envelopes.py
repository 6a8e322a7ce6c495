"""Packing landed consumption into envelopes and publishing them to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.operators import envelopes as env
from gridkeep.session import ensure_utc, scratch_path
from gridkeep.tables import read_table

NAMESPACE = "https://data.example-energy.test/"
TOPICS = ("consumption.store", "consumption.harmonize")
MESSAGE_KEY = ["run_id", "cups", "data_type"]


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return env.consumption_envelopes(read_table(spark, tables_dir, "consumption"), NAMESPACE)


def pack_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize every envelope with its records as JSON (run id, never credentials) and list them."""
    envelopes = _envelopes(spark, tables_dir)
    path = scratch_path(spark, "envelopes")
    envelopes.write.json(path)
    written = spark.read.schema(
        "`run_id` STRING, `cups` STRING, `data_type` STRING, `message_part` STRING, `n_records` INT, "
        "`row_keys` ARRAY<STRING>, `first_ts` TIMESTAMP, `last_ts` TIMESTAMP"
    ).json(path)
    return written.select("run_id", "cups", "data_type", "message_part", "n_records", "row_keys", "first_ts", "last_ts")


_PACK_SQL = """
o AS (SELECT run_id, cups, data_type, datetime, cups || '~' || epoch(datetime)::BIGINT::VARCHAR AS k,
             row_number() OVER (PARTITION BY run_id, cups, data_type ORDER BY datetime, fetched_at, consumptionKWh NULLS LAST) - 1 AS pos,
             count(*) OVER (PARTITION BY run_id, cups, data_type) AS n
      FROM consumption),
env AS (SELECT run_id, cups, data_type, (pos // 1000 + 1)::VARCHAR || '/' || ((n + 999) // 1000)::VARCHAR AS message_part,
               count(*)::INTEGER AS n_records, list(k ORDER BY pos) AS row_keys, arg_min(datetime, pos) AS first_ts,
               arg_max(datetime, pos) AS last_ts
        FROM o GROUP BY run_id, cups, data_type, pos // 1000, n)
"""

PACK_ENVELOPES_SQL = "WITH " + _PACK_SQL + " SELECT * FROM env"


def publish_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each envelope to the store and harmonize topics, partitioned by topic."""
    messages = env.publish_fanout(_envelopes(spark, tables_dir), TOPICS, MESSAGE_KEY)
    path = scratch_path(spark, "topics")
    env.write_topics(messages, path)
    return spark.read.schema("`message_key` STRING, `n_records` INT, `value` STRING, `topic` STRING").parquet(path).select(
        "topic", "message_key", "n_records"
    )


PUBLISH_FANOUT_SQL = (
    "WITH "
    + _PACK_SQL
    + """
SELECT t.topic, run_id || '~' || cups || '~' || data_type || '~' || message_part AS message_key, n_records
FROM env, (VALUES ('consumption.store'), ('consumption.harmonize')) t(topic)
"""
)
