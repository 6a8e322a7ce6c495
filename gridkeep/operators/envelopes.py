"""Envelopes: ordered slices of at most 1,000 records with routing metadata, fanned out to topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridkeep.functions.ordinals import with_ordinal

RECORDS_PER_MESSAGE = 1000
#: Records that one task gathers into envelopes, about.
RECORDS_PER_TASK = 250_000


def pack_envelopes(
    records: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    row_key: Column,
    metadata: dict[str, Column],
    size: int = RECORDS_PER_MESSAGE,
) -> DataFrame:
    """Cut each group's ordered records into consecutive slices of at most ``size``.

    The position of a record inside its group comes from range-partitioned
    ordinals, so one very large group never sits in one task; each envelope
    then gathers at most ``size`` records.  ``message_part`` is 'i/n'.  A
    group without records gives no envelope.
    """
    payload = [c for c in records.columns]
    whole = not group_cols
    if whole:
        records = records.withColumn("_all", F.lit(0))
        group_cols = ["_all"]
    keyed = records.withColumn("_row_key", row_key)
    # More records give more tasks, not larger ones.
    shuffle_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    tasks = max(shuffle_partitions, -(-records.count() // RECORDS_PER_TASK))
    numbered = with_ordinal(keyed, order_cols, name="_pos", group_cols=group_cols, num_partitions=tasks, total="_total")
    sliced = numbered.withColumn("_slice", F.floor(F.col("_pos") / F.lit(size)))
    rec = F.struct(F.col("_pos"), F.col("_row_key"), F.struct(*payload).alias("_r"))
    env = sliced.repartition(tasks, *group_cols, "_slice").groupBy(*group_cols, "_slice").agg(
        F.array_sort(F.collect_list(rec)).alias("_recs"), F.ceil(F.max("_total") / F.lit(size)).alias("_parts")
    )
    return env.select(
        *[g for g in group_cols if g != "_all"],
        *[v.alias(k) for k, v in metadata.items()],
        F.concat_ws("/", (F.col("_slice") + 1).cast("string"), F.col("_parts").cast("string")).alias("message_part"),
        F.size("_recs").alias("n_records"),
        F.transform("_recs", lambda r: r["_row_key"]).alias("row_keys"),
        F.transform("_recs", lambda r: r["_r"]).alias("data"),
    )


def consumption_envelopes(consumption: DataFrame, namespace: str, source: str = "consumption") -> DataFrame:
    """Envelopes of landed consumption per (run_id, cups, data_type), records by time."""
    order = [F.col("datetime"), F.col("fetched_at"), F.col("consumptionKWh").asc_nulls_last()]
    key = F.concat_ws("~", F.col("cups"), F.unix_seconds("datetime").cast("string"))
    env = pack_envelopes(
        consumption,
        ["run_id", "cups", "data_type"],
        order,
        key,
        {"namespace": F.lit(namespace), "collection_type": F.col("data_type"), "source": F.lit(source)},
    )
    return env.withColumn("first_ts", F.col("data")[0]["datetime"]).withColumn(
        "last_ts", F.element_at(F.col("data"), -1)["datetime"]
    )


def publish_fanout(envelopes: DataFrame, topics: Sequence[str], key_cols: Sequence[str]) -> DataFrame:
    """Each envelope once per topic: (topic, message_key, value) with the envelope as JSON."""
    key = F.concat_ws("~", *[F.col(c) for c in key_cols], F.col("message_part"))
    body = F.to_json(F.struct(*[F.col(c) for c in envelopes.columns]))
    return envelopes.select(
        F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
        key.alias("message_key"),
        "n_records",
        body.alias("value"),
    )


def write_topics(messages: DataFrame, path: str | None = None, kafka_servers: str | None = None) -> None:
    """Deliver fanned-out messages: to a folder partitioned by topic, or to Kafka where its connector is installed.

    A failed write raises, so callers commit state only after delivery.
    """
    if kafka_servers is None:
        if path is None:
            raise ValueError("give a folder or Kafka servers")
        messages.write.partitionBy("topic").parquet(path)
        return
    try:
        (
            messages.select("topic", F.col("message_key").alias("key"), "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .save()
        )
    except Exception as exc:
        if "kafka" in str(exc).lower() and ("find data source" in str(exc).lower() or "not found" in str(exc).lower()):
            raise RuntimeError("the Kafka connector is not installed; publish to a folder instead") from exc
        raise
