"""Resharding that moves as few bytes as possible.

Old shards and new capacities form a transport problem: a byte that stays costs
nothing, one that moves costs one.  Its minimum-cost flow says how much each
old shard hands to each new one.  The flow is filled with blocks, hash slices
of an old shard, and only then are rows assigned and the files written.  The
driver sees one line per block, a number that parameters bound.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridkeep.llm.common import crc32_text, read_documents, text_or_empty
from gridkeep.session import scratch_path

N_SHARDS = 40
#: Stands for the shard of rows that have none yet.
NO_SHARD = -1
#: Blocks in each old shard, and bytes that a row takes besides its text.
BLOCKS, ROW_BYTES = 1024, 16
#: Bytes of text in one written file.
FILE_BYTES = 256 << 20
#: Columns that resharding adds.
ADDED = ("slot", "moved", "shard")


def min_cost_flow(supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray) -> np.ndarray:
    """Amounts from each supply to each capacity at the least total cost (successive shortest paths).

    The capacities must hold all supplies.  Nodes are shards, so the dense matrices are small.
    """
    flow = np.zeros(costs.shape, dtype=np.int64)
    left, room = np.array(supplies, dtype=np.int64), np.array(capacities, dtype=np.int64)
    while left.any():
        # Bellman-Ford from all supplies with something left; a used edge can be walked back at minus its cost.
        to_new = np.full(len(room), np.inf)
        to_old = np.where(left > 0, 0.0, np.inf)
        from_old, from_new = np.zeros(len(room), int), np.full(len(left), -1)
        while True:
            through = to_old[:, None] + costs
            best = through.min(axis=0)
            better = best < to_new
            from_old[better], to_new[better] = through.argmin(axis=0)[better], best[better]
            back = np.where(flow > 0, to_new[None, :] - costs, np.inf)
            best = back.min(axis=1)
            better = best < to_old
            if not better.any():
                break
            from_new[better], to_old[better] = back.argmin(axis=1)[better], best[better]
        new = int(np.where(room > 0, to_new, np.inf).argmin())
        path, amount, at = [], int(room[new]), new
        while True:
            old = int(from_old[at])
            path.append((old, at, 1))
            if from_new[old] < 0:
                amount = min(amount, int(left[old]))
                break
            at = int(from_new[old])
            amount = min(amount, int(flow[old, at]))
            path.append((old, at, -1))
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[path[-1][0]] -= amount
        room[new] -= amount
    return flow


def assign_blocks(blocks: Sequence[tuple[int, int, int]], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """New shard of each block (old shard, block, bytes), following the minimum-cost flow.

    An old shard's blocks go, largest first, to the new shard that the flow still owes most.  Last, small blocks move
    from the fullest to the emptiest shard while that brings them closer to their capacities.
    """
    supplies: dict[int, int] = defaultdict(int)
    own: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for old, block, size in blocks:
        supplies[old] += size
        own[old].append((size, block))
    olds = sorted(supplies)
    costs = np.array([[float(i != j) for j in range(len(capacities))] for i in olds]).reshape(len(olds), len(capacities))
    flow = min_cost_flow([supplies[i] for i in olds], capacities, costs)
    placed: dict[tuple[int, int], int] = {}
    held: list[list[tuple[int, int, int]]] = [[] for _ in capacities]
    over = [-c for c in capacities]
    for row, old in enumerate(olds):
        owed = [(-int(f), j) for j, f in enumerate(flow[row]) if f]
        heapq.heapify(owed)
        for size, block in sorted(own[old], reverse=True):
            due, j = heapq.heappop(owed)
            heapq.heappush(owed, (due + size, j))
            held[j].append((size, old, block))
            over[j] += size
    for shard in held:
        shard.sort()
    for _ in range(64 * len(capacities)):
        full, empty = int(np.argmax(over)), int(np.argmin(over))
        gap = over[full] - over[empty]
        at = int(np.searchsorted([b[0] for b in held[full]], gap // 2, side="right")) - 1
        if at < 0:
            break
        moved = held[full].pop(at)
        held[empty].append(moved)
        held[empty].sort()
        over[full] -= moved[0]
        over[empty] += moved[0]
    for j, shard in enumerate(held):
        placed.update({(old, block): j for _, old, block in shard})
    return placed


def kept_names(columns: Sequence[str]) -> list[str]:
    """The names of the columns beside the added ones: those that clash get ``old_`` in front."""
    taken, out = {c.lower() for c in (*columns, *ADDED)}, []
    for name in columns:
        if name.lower() in ADDED:
            while name.lower() in taken:
                name = f"old_{name}"
            taken.add(name.lower())
        out.append(name)
    return out


def reshard(docs: DataFrame, old_shard: str, n_shards: int = N_SHARDS, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with new ``shard``, ``slot`` (gapless from 0) and ``moved``, as written files.

    All columns of ``docs`` are kept, ``doc_id``, ``text`` and ``old_shard`` among them; one that is named like a new
    column gets ``old_`` in front.

    New shards get near equal bytes.  ``old_shard`` is a number; shards from ``n_shards`` on are given up, and rows
    without a shard are moved into one.  Rows with
    null ids or texts and repeated rows are placed like others.  An empty table gives no rows.  The files lie in a new
    folder, partitioned by shard, each row once.
    """
    spark = docs.sparkSession
    size = F.octet_length(text_or_empty()) + ROW_BYTES
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int")
    # The row travels as one column, so its names can't clash with those of the plan.
    rows = docs.select(
        F.struct("*").alias("row"), size.alias("size"), F.coalesce(F.col(old_shard).cast("int"), F.lit(NO_SHARD)).alias("_old"), block.alias("_block")
    )
    sums = rows.groupBy("_old", "_block").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["bytes"] for r in sums)
    capacities = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    placed = assign_blocks([(r["_old"], r["_block"], r["bytes"]) for r in sums], capacities)
    # A shard is written in parts of blocks; each part's first slot follows from the counts.
    parts = max(1, -(-total // n_shards // FILE_BYTES))
    slots: dict[tuple[int, int], int] = defaultdict(int)
    for r in sums:
        slots[placed[r["_old"], r["_block"]], r["_block"] % parts] += r["n"]
    first, before = {}, [0] * n_shards
    for shard, part in sorted(slots):
        first[shard, part] = before[shard]
        before[shard] += slots[shard, part]
    plan = spark.createDataFrame(
        [(i, b, j, b % parts, first[j, b % parts]) for (i, b), j in placed.items()],
        "_old int, _block int, shard int, _part int, _first bigint",
    )
    spread = Window.partitionBy("shard", "_part").orderBy("_old", "_block", "row.doc_id", crc32_text(F.col("row.text")))
    path = scratch_path(spark, "shards")
    own = [F.col("row").getField(c).alias(name) for c, name in zip(docs.columns, kept_names(docs.columns))]
    placed_rows = (
        rows.join(F.broadcast(plan), ["_old", "_block"])  # at most old shards * blocks rows
        .withColumn("slot", (F.row_number().over(spread) - 1 + F.col("_first")).cast("bigint"))
        .select(*own, "slot", (F.col("_old") != F.col("shard")).alias("moved"), "shard")
    )
    placed_rows.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed_rows.schema).parquet(path)


def file_shards(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """``docs`` with ``old_shard``: its data files in order of name, dealt to the shards in turn."""
    files = docs.select(F.input_file_name().alias("file")).distinct()  # one short row per file
    numbered = files.withColumn("old_shard", (F.row_number().over(Window.orderBy("file")) - 1) % n_shards)
    rows = docs.select(F.struct("*").alias("row"), F.input_file_name().alias("file"))
    return rows.join(F.broadcast(numbered), "file").select("row.*", "old_shard")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents dealt from their present files to 40 shards of equal bytes, read back from the new files."""
    docs = file_shards(read_documents(spark, tables_dir))
    return reshard(docs, "old_shard").select(
        "doc_id",
        (F.octet_length(text_or_empty()) + ROW_BYTES).cast("bigint").alias("size"),
        crc32_text(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "moved",
    )
