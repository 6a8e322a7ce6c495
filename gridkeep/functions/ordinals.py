"""Dense ordinals over a total order without funnelling rows through one task.

Spark has no distributed ``row_number`` over a whole table: an unpartitioned
window moves every row into one partition.  Here the rows are range
partitioned on the ordering (a fixed partition count, so adaptive execution
never renumbers the partitions), numbered inside each range partition, and
shifted by the row counts of the earlier partitions.  The per-partition count
table has at most ``partitions x groups`` rows.

With ``group_cols`` the ordinal restarts in each group.  A hot group is spread
over many range partitions, so no single task holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridkeep.session import checkpoint_root


def _num_partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_ordinal(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    name: str = "ordinal",
    group_cols: Sequence[str] = (),
    start: int = 0,
    num_partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_cols`` (within ``group_cols``).

    ``total`` names a further column for the number of rows in the group.

    ``order_cols`` must make the order total within a group for the result to
    be deterministic.
    """
    groups = [F.col(g) for g in group_cols]
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = _num_partitions(df, num_partitions)
    checkpoint_root(df.sparkSession)
    # Range bounds are sampled per exchange; the checkpoint fixes one partitioning for every branch below
    # (and cuts the lineage, so a lost executor does not re-sample different bounds).
    ranged = df.repartitionByRange(n, *(groups + orders)).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local_window = Window.partitionBy("_pid", *group_cols).orderBy(*orders)
    spread = ranged.repartition(n, "_pid", *group_cols) if num_partitions else ranged
    numbered = spread.withColumn("_local", F.row_number().over(local_window) - 1)
    counts = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    spec = Window.partitionBy(*group_cols) if group_cols else Window
    before = spec.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_cnt").over(spec.partitionBy(*group_cols)))
    offsets = offsets.drop("_cnt")
    joined = numbered.join(offsets, on=["_pid", *group_cols], how="inner")
    return joined.withColumn(name, (F.col("_local") + F.col("_offset") + F.lit(start)).cast("bigint")).drop(
        "_pid", "_local", "_offset"
    )
