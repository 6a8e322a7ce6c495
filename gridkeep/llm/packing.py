"""Best-fit packing of documents into fixed-length training sequences, in a tree of rounds.

Every task packs its own pieces, longest first, each into the open sequence
that it fills best.  Nearly full sequences are done, with their token ids, and
never leave the task.  The underfull ones become items themselves and meet those
of other tasks in the next, smaller round, until one task has packed the rest or
a round no longer saves sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.llm.common import read_documents, slices, staged
from gridkeep.llm.wordcache import word_cache

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE = 2048
#: A sequence with at most this many free places is done.
NEARLY_FULL = 8
#: Token ids that a task packs at a time (4 bytes each).
TOGETHER = 1 << 20
_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>"
_MEMBERS = "array<struct<offset: bigint, doc_id: bigint, piece: int, start: bigint, length: bigint>>"


def _cut(tokenizer_path: str, end_id: int, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of documents (doc_id, text) into batches of their pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = word_cache(tokenizer_path), np.array([end_id], np.int32)
        for batch in batches:
            for rows in slices(batch):
                out: list[tuple] = []
                held: list[np.ndarray] = []
                for key, ids in zip(rows.column(0).to_pylist(), cache.encode(rows.column(1))):
                    held += [ids.astype(np.int32), end]
                    stops = range(len(ids) % limit + 1, len(ids) + 2, limit)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - limit) if piece else 0
                        out.append((key, piece, start, stop - start))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
                # Pieces follow each other without gaps, so their lengths cut the ids of all documents.
                bounds = np.concatenate([[0], np.cumsum(columns[3].to_numpy())])
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(held))))
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, limit: int = SEQUENCE) -> DataFrame:
    """Each document's ids, ended by ``end_id``, in pieces of at most ``limit``; only the first may be shorter.

    Columns: doc_id, piece, start, length, ids.  A null text is empty, which leaves the end id.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_cut(tokenizer_path, end_id, limit), _PIECE)


def _as_items(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of pieces as items (ids, members) with one member each."""
    for batch in pieces:
        offsets = pa.array(np.zeros(len(batch), np.int64))
        own = pa.StructArray.from_arrays([offsets, *batch.columns[:4]], ["offset", "doc_id", "piece", "start", "length"])
        members = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1), pa.int32()), own)
        yield pa.record_batch([batch.column(4), members], ["ids", "members"])


def best_fit(lengths: np.ndarray, capacity: int = SEQUENCE) -> np.ndarray:
    """The bin of each item: longest items first, each into the fullest bin that still holds it."""
    bins = np.zeros(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free places
    some, n_bins = 0, 0  # bit r: a bin with r free places is open
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = some >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = free[room].pop()
            if not free[room]:
                some ^= 1 << room
        else:
            room, own, n_bins = capacity, n_bins, n_bins + 1
        bins[item] = own
        if room > length:
            if not free[room - length]:
                some |= 1 << room - length
            free[room - length].append(own)
    return bins


def _pack_round(rows: DataFrame, level: int, capacity: int, to_items: Callable = iter) -> DataFrame:
    """Sequences packed by each task from its items (ids, members): sequence_id, filled, ids, members.

    ``to_items`` makes the items from batches of other rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = (level << 56) | (TaskContext.get().partitionId() << 32)

        def sequences(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            ids, members = (pa.concat_arrays([batch.column(i) for batch in held]) for i in (0, 1))
            lengths = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            bins = best_fit(lengths, capacity)
            order = np.argsort(bins, kind="stable")
            stops = np.cumsum(np.bincount(bins))
            for first in range(0, len(stops), 1024):
                # The items of up to 1024 sequences, one sequence after another.
                ends = stops[first : first + 1024]
                start = stops[first - 1] if first else 0
                own, bounds = order[start : ends[-1]], np.concatenate([[start], ends]) - start
                before = np.concatenate([[0], np.cumsum(lengths[own])])
                filled = np.diff(before[bounds])
                within = before[:-1] - np.repeat(before[bounds[:-1]], np.diff(bounds))
                places = members.take(pa.array(own))
                counts, columns = places.offsets.to_numpy(), places.flatten().flatten()
                columns[0] = pa.array(columns[0].to_numpy() + np.repeat(within, np.diff(counts)))
                places = pa.StructArray.from_arrays(columns, ["offset", "doc_id", "piece", "start", "length"])
                yield pa.record_batch(
                    [
                        pa.array(number + np.arange(len(ends))),
                        pa.array(filled),
                        pa.ListArray.from_arrays(pa.array(before[bounds], pa.int32()), ids.take(pa.array(own)).flatten()),
                        pa.ListArray.from_arrays(pa.array(counts[bounds], pa.int32()), places),
                    ],
                    ["sequence_id", "filled", "ids", "members"],
                )
                number += len(ends)

        held, n = [], 0
        for batch in to_items(batches):
            for part in slices(batch, 4 * TOGETHER):
                held.append(part)
                n += len(part.column(0).flatten())
                if n >= TOGETHER:
                    yield from sequences(held)
                    held, n = [], 0
        if n:
            yield from sequences(held)
        held.clear()
        pa.default_memory_pool().release_unused()  # idle workers would hold it while other stages need it

    return rows.mapInArrow(
        pack, f"sequence_id bigint, filled bigint, ids array<int>, members {_MEMBERS}"
    )


def _all_rounds(rows: DataFrame, to_items: Callable, capacity: int, nearly_full: int) -> DataFrame:
    """The sequences of the first round over ``rows`` and of those that merge what it leaves."""
    packed = staged(_pack_round(rows, 0, capacity, to_items), "packed-0")
    under = F.col("filled") < capacity - nearly_full
    done, level, before = [], 0, None
    while True:
        left = packed.where(under).count()
        tasks = -(-left * capacity // TOGETHER)
        if before == 1 or left <= 1 or (before is not None and tasks >= before):
            break
        done.append(packed.where(~under))
        before, level = tasks, level + 1
        items = packed.where(under).select("ids", "members").repartition(tasks)
        packed = staged(_pack_round(items, level, capacity), f"packed-{level}")
    for more in done:
        packed = packed.union(more)
    return packed.select("sequence_id", "ids", "members")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, capacity: int = SEQUENCE, nearly_full: int = NEARLY_FULL
) -> DataFrame:
    """``docs`` (doc_id, text) as the pieces of ``token_pieces``, packed into sequences by the task that encodes them.

    One row per sequence: sequence_id, ids (all its tokens in order) and members.  Members say which tokens of which
    document lie where: offset, doc_id, piece, start, length.  Every piece lies in exactly one sequence; repeated rows
    are packed one by one.  No documents give no rows.
    """
    cut = _cut(tokenizer_path, end_id, capacity)
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return _all_rounds(rows, lambda batches: _as_items(cut(batches)), capacity, nearly_full)


def pack(pieces: DataFrame, capacity: int = SEQUENCE, nearly_full: int = NEARLY_FULL) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids) with ``sequence_id`` and their ``offset`` in it.

    The packing of ``pack_documents`` for pieces made before, with a row for each.
    """
    rows = pieces.select("doc_id", "piece", "start", "length", "ids")
    packed = _all_rounds(rows, _as_items, capacity, nearly_full)
    placed = packed.select("sequence_id", "ids", F.explode("members").alias("own"))
    ids = F.slice("ids", F.col("own.offset").cast("int") + 1, F.col("own.length").cast("int"))
    names = (f"own.{c}" for c in ("doc_id", "piece", "start", "length"))
    return placed.select(*names, ids.alias("ids"), "sequence_id", "own.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The rows of ``pack``, in any order, gathered into sequences as ``pack_documents`` returns them."""
    own = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    places = F.transform("own", lambda x: F.struct(*(x[c].alias(c) for c in ("offset", "doc_id", "piece", "start", "length"))))
    return (
        packed.groupBy("sequence_id")
        .agg(own.alias("own"))
        .select("sequence_id", F.flatten("own.ids").alias("ids"), places.alias("members"))
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place and a checksum of every piece of every document in sequences of 2048 tokens.

    TOKENIZER_DIR names the default folder.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    @F.arrow_udf("array<bigint>")
    def checksums(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        """CRC-32 of each member's ids as little-endian 32-bit numbers."""
        data = memoryview(ids.flatten().to_numpy().astype("<i4", copy=False)).cast("B")
        stops = np.cumsum(lengths.flatten().to_numpy()) * 4
        sums = [zlib.crc32(data[a:b]) for a, b in zip([0, *stops.tolist()], stops.tolist())]
        bounds = lengths.offsets.to_numpy() - (lengths.offsets[0].as_py() if len(lengths) else 0)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sums, pa.int64()))

    packed = pack_documents(read_documents(spark, tables_dir), path)
    summed = packed.select("sequence_id", "members", checksums("ids", F.col("members.length")).alias("sums"))
    rows = summed.select("sequence_id", F.explode(F.arrays_zip("members", "sums")).alias("own"))
    return rows.select(
        *(f"own.members.{c}" for c in ("doc_id", "piece", "start", "length")),
        F.col("own.sums").alias("ids_crc32"),
        "sequence_id",
        "own.members.offset",
    )
