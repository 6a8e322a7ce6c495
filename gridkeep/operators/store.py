"""Keyed storage: row keys, cells, last-write-wins upserts and versioned snapshots on Parquet.

Without a table format there is no MERGE, and a job must not overwrite the
table it reads.  Each commit therefore writes a new folder
``<root>/data/v=<n>/attempt=<id>`` and then one row in ``<root>/commits`` that
names it.  Readers follow the newest such row: a folder that a stopped run left
half-written has none, and a version without rows counts like any other.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridkeep.functions.ordinals import with_ordinal
from gridkeep.functions.text import join_key


def composite_row_key(df: DataFrame, key_fields: Sequence[str], name: str = "row_key") -> DataFrame:
    """Key = key fields joined by '~' (NULL gives an empty part); key fields leave the payload."""
    payload = [c for c in df.columns if c not in key_fields]
    return df.select(join_key(*[F.col(k) for k in key_fields]).alias(name), *payload)


def auto_row_key(df: DataFrame, run_id: str, order_cols: Sequence[str | Column], name: str = "row_key") -> DataFrame:
    """Key = '<run id>~<n>' with a dense n = 0, 1, ... over the input order."""
    numbered = with_ordinal(df, order_cols, name="_n")
    return numbered.withColumn(name, F.concat_ws("~", F.lit(run_id), F.col("_n").cast("string"))).drop("_n")


def records_to_cells(df: DataFrame, key: str, family: str = "info", fields: Sequence[str] | None = None) -> DataFrame:
    """One string cell (row_key, family, qualifier, value) per record and field; NULL stays NULL."""
    names = list(fields) if fields is not None else [c for c in df.columns if c != key]
    cells = F.explode(
        F.array(*[F.struct(F.lit(n).alias("qualifier"), F.col(n).cast("string").alias("value")) for n in names])
    )
    return df.select(F.col(key).alias("row_key"), cells.alias("_c")).select(
        "row_key", F.lit(family).alias("family"), "_c.qualifier", "_c.value"
    )


def cells_to_records(cells: DataFrame, fields: Sequence[str], key: str = "row_key", column: str = "column") -> DataFrame:
    """Cells 'family:qualifier' back to records: prefix stripped, qualifiers pivoted, key as ``id``.

    The field list is given, so the pivot needs no extra pass to discover it.
    A missing cell gives NULL.
    """
    qualifier = F.regexp_replace(F.col(column), r"^[^:]*:", "")
    return (
        cells.select(F.col(key).alias("id"), qualifier.alias("_q"), F.col("value"))
        .groupBy("id")
        .pivot("_q", list(fields))
        .agg(F.first("value"))
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` per key; a partial aggregate, so hot keys merge map-side."""
    payload = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), order_struct).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])
    )


def upsert_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Last write wins per cell (row_key, family, qualifier) by version; absent cells keep old values."""
    cols = ["row_key", "family", "qualifier", "value", "version"]
    both = old.select(*cols).unionByName(new.select(*cols))
    return latest_per_key(both, ["row_key", "family", "qualifier"], ["version"])


def upsert_state(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the whole row of every key in ``new``; untouched keys stay as they are."""
    return old.join(new.select(*keys), list(keys), "left_anti").unionByName(new.select(*old.columns))


# Versioned folders -------------------------------------------------------


def new_attempt() -> str:
    """A sortable, unique attempt id: commits never write into an existing folder."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


_COMMIT = "version INT, attempt STRING, columns STRING"


def _latest(spark: SparkSession, root: str) -> Row | None:
    try:
        commits = spark.read.schema(_COMMIT).parquet(f"{root}/commits")
    except AnalysisException:  # nothing was committed yet
        return None
    return commits.agg(F.max(F.struct("version", "attempt", "columns")).alias("latest")).first()["latest"]


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version under ``root``, or None when nothing was committed."""
    latest = _latest(spark, root)
    return None if latest is None else latest["version"]


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the next version of ``root`` and return its number.

    The data goes to a fresh attempt folder.  The commit row is a single
    small file, written last, so readers see the version whole or not at all.
    """
    spark = df.sparkSession
    version, attempt = (current_version(spark, root) or 0) + 1, new_attempt()
    df.write.partitionBy(*partition_by).parquet(f"{root}/data/v={version}/attempt={attempt}")
    commit = spark.createDataFrame([(version, attempt, df.schema.json())], _COMMIT)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return version


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """Rows of the highest committed version, or None."""
    latest = _latest(spark, root)
    if latest is None:
        return None
    columns = StructType.fromJson(json.loads(latest["columns"])) if schema is None else StructType.fromDDL(schema)
    rows = spark.read.schema(columns).parquet(f"{root}/data/v={latest['version']}/attempt={latest['attempt']}")
    return rows.select(*columns.fieldNames())  # partition columns are read last


def replace_snapshot(df: DataFrame, root: str, index_field: str) -> bool:
    """Replace the collection with ``df`` keyed by ``_id``; an empty input leaves it untouched."""
    if df.isEmpty():
        return False
    write_version(df.withColumnRenamed(index_field, "_id"), root)
    return True


def append_documents(docs: DataFrame, path: str) -> None:
    """Append rows as JSON documents, with no de-duplication."""
    docs.write.mode("append").json(path)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a batch is NULL there."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def stamp_versions(imports: DataFrame, order_cols: Sequence[str], first: int = 1, previous: DataFrame | None = None,
                   dataset_cols: Sequence[str] = ()) -> DataFrame:
    """Number successive imports: each version is the previous plus one.

    ``previous`` holds already recorded versions per dataset (columns
    ``dataset_cols`` + ``version``); new imports continue after its maximum.
    """
    numbered = with_ordinal(imports, order_cols, name="_k", group_cols=dataset_cols)
    if previous is None:
        return numbered.withColumn("version", (F.col("_k") + F.lit(first)).cast("int")).drop("_k")
    if dataset_cols:
        last = previous.groupBy(*dataset_cols).agg(F.max("version").alias("_last"))
        joined = numbered.join(last, list(dataset_cols), "left")
    else:
        scalar = previous.agg(F.max("version").alias("m")).first()["m"]
        joined = numbered.withColumn("_last", F.lit(scalar).cast("int"))
    base = F.coalesce(F.col("_last") + 1, F.lit(first))
    return joined.withColumn("version", (F.col("_k") + base).cast("int")).drop("_k", "_last")
