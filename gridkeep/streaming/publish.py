"""Continuous publishing of landed consumption as envelopes on two topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.operators.envelopes import consumption_envelopes, publish_fanout
from gridkeep.streaming.common import read_batches, run_available, write_batch_once

MESSAGE_SCHEMA = "`message_key` STRING, `n_records` INT, `value` STRING, `topic` STRING"


def publish_stream(stream: DataFrame, topics_root: str, checkpoint: str, namespace: str, topics, key_cols) -> None:
    """Pack each micro-batch into envelopes and write them per topic, each batch exactly once.

    Envelope numbering assumes a (run_id, cups, data_type) group arrives in
    one batch, as it does when each fetch run lands as its own file.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = publish_fanout(consumption_envelopes(batch, namespace), topics, key_cols)
        write_batch_once(messages, topics_root, batch_id, ("topic",))

    run_available(stream, handle, checkpoint)


def published(spark: SparkSession, topics_root: str) -> DataFrame:
    """Every published message once: (topic, message_key, n_records)."""
    rows = read_batches(spark, topics_root, MESSAGE_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], "`topic` STRING, `message_key` STRING, `n_records` INT")
    latest = rows.groupBy("topic", "message_key").agg(F.max_by("n_records", "batch").alias("n_records"))
    return latest.select("topic", "message_key", "n_records")
