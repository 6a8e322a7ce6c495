"""Shared pieces: file-stream readers and idempotent per-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Micro-batches whose output lies in one folder: who has read a span to its end never lists it again.
SPAN = 1000
_MARKER = "`attempt` STRING, `span` BIGINT, `batch` BIGINT, `marker` STRING"


def read_parquet_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of a folder as a stream, ``max_files_per_trigger`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def read_json_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """JSON-lines files of a folder as a stream with a declared schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).json(folder)


def _folder(batch_id: int) -> str:
    return f"span={batch_id // SPAN}/batch={batch_id}"


def _markers(spark: SparkSession, root: str, below: str) -> DataFrame | None:
    """Commit markers in a folder below ``_commits``, or None where there are none."""
    try:
        return spark.read.schema(_MARKER).option("basePath", f"{root}/_commits").parquet(f"{root}/_commits/{below}")
    except AnalysisException:
        return None


def write_batch_once(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's output exactly once.

    The output goes to a fresh attempt folder, then a commit marker names
    that attempt.  A replayed batch whose marker exists writes nothing, so a
    restart neither repeats nor overwrites earlier output.
    """
    from gridkeep.operators.store import new_attempt

    spark = df.sparkSession
    if _markers(spark, root, _folder(batch_id)) is not None:
        return
    attempt = new_attempt()
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{root}/{_folder(batch_id)}/attempt={attempt}")
    marker = spark.createDataFrame([(attempt,)], "`attempt` STRING").coalesce(1)
    marker.write.parquet(f"{root}/_commits/{_folder(batch_id)}/marker={new_attempt()}")


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now in micro-batches, then stop; the checkpoint makes restarts resume."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream failed: {exc}")
    return query


def read_batches(spark: SparkSession, root: str, schema: str, after: int = -1) -> DataFrame | None:
    """Committed outputs of the batches behind ``after`` with a ``batch`` column, or None without any.

    One attempt per batch is read: the first committed one.  Only the spans of those batches are listed.
    """
    spans, markers = [], None
    while (own := _markers(spark, root, f"span={(after + 1) // SPAN + len(spans)}")) is not None:
        markers = own if markers is None else markers.union(own)
        spans.append(f"{root}/span={(after + 1) // SPAN + len(spans)}")
    if markers is None:
        return None
    first = markers.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    rows = spark.read.schema(schema + ", `span` BIGINT, `batch` BIGINT, `attempt` STRING").option("basePath", root).parquet(*spans)
    columns = [c for c in rows.columns if c not in ("span", "attempt")]
    return rows.where(F.col("batch") > after).join(first, ["batch", "attempt"], "left_semi").select(*columns)
