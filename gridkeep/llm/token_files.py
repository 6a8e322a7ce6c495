"""Token ids as patched frame-of-reference files.

Ids are cut into blocks.  A block stores the smallest id once, packs the
distance of each id from it at a width that holds a chosen percentile of them,
and lists the few that need more bits as exceptions.  An index of block starts
lets a reader decode any range without the rest of the file.

A segment is one self-contained file image of about a million ids with the
documents in it; Spark writes segments as binary cells, so that a lost task
leaves nothing half-written on any store.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridkeep.llm.common import partitions, read_documents, slices
from gridkeep.llm.wordcache import word_cache
from gridkeep.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Ids in a block, and the share of them that the packed width holds.
BLOCK, PERCENTILE = 1024, 95
SEGMENT_IDS = 1 << 20
_HEAD = struct.Struct("<4sIQI")  # magic, documents, ids, exceptions
_INDEX = np.dtype([("start", "<u8"), ("first_exception", "<u4"), ("minimum", "<u4"), ("width", "u1")])
_EXCEPTION = np.dtype([("at", "<u2"), ("above", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("length", "<u8"), ("has_id", "u1")])


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value takes."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def encode_segment(ids: np.ndarray, doc_ids: np.ndarray, has_id: np.ndarray, lengths: np.ndarray) -> bytes:
    """The file image of ``ids``, which are the documents' ids one after another."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.full(n_blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    rows = padded.reshape(n_blocks, BLOCK)
    index = np.zeros(n_blocks, _INDEX)
    if n_blocks:
        index["minimum"] = rows.min(axis=1)
        above = rows - index["minimum"][:, None]
        at = BLOCK * PERCENTILE // 100 - 1
        index["width"] = _bits(np.partition(above, at, axis=1)[:, at])
        sizes = index["width"].astype(np.int64) * BLOCK // 8
        index["start"] = np.cumsum(sizes) - sizes
        payload = np.zeros(int(sizes.sum()), np.uint8)
        block, place = np.nonzero(above >> index["width"][:, None])
        exceptions = np.zeros(len(block), _EXCEPTION)
        exceptions["at"], exceptions["above"] = place, above[block, place]
        index["first_exception"] = np.searchsorted(block, np.arange(n_blocks))
        for width in np.unique(index["width"]):
            same = np.flatnonzero(index["width"] == width)
            bits = np.unpackbits(above[same].view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
            packed = np.packbits(bits.reshape(len(same), -1), axis=1, bitorder="little")
            payload[index["start"][same].astype(np.int64)[:, None] + np.arange(packed.shape[1])] = packed
    else:
        exceptions, payload = np.zeros(0, _EXCEPTION), np.zeros(0, np.uint8)
    documents = np.zeros(len(lengths), _DOCUMENT)
    documents["doc_id"], documents["length"], documents["has_id"] = doc_ids, lengths, has_id
    head = _HEAD.pack(b"PFR1", len(documents), len(ids), len(exceptions))
    return b"".join([head, documents.tobytes(), index.tobytes(), exceptions.tobytes(), payload.tobytes()])


def read_documents_table(data: bytes) -> np.ndarray:
    """The segment's documents: doc_id, length, has_id."""
    _, n_docs, _, _ = _HEAD.unpack_from(data)
    return np.frombuffer(data, _DOCUMENT, n_docs, _HEAD.size)


def decode_range(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The segment's ids from ``first`` up to ``last`` (all by default); only the blocks that hold them are read."""
    magic, n_docs, n_ids, n_exceptions = _HEAD.unpack_from(data)
    if magic != b"PFR1":
        raise ValueError("not a token segment")
    last = n_ids if last is None else min(last, n_ids)
    if first >= last:
        return np.zeros(0, np.uint32)
    at = _HEAD.size + n_docs * _DOCUMENT.itemsize
    index = np.frombuffer(data, _INDEX, -(-n_ids // BLOCK), at)
    at += index.nbytes
    exceptions = np.frombuffer(data, _EXCEPTION, n_exceptions, at)
    payload = np.frombuffer(data, np.uint8, offset=at + exceptions.nbytes)
    low, high = first // BLOCK, -(-last // BLOCK)
    ends = np.append(index["first_exception"], n_exceptions)
    index = index[low:high]
    out = np.zeros((len(index), BLOCK), np.uint32)
    for width in np.unique(index["width"]):
        if not width:
            continue
        same = np.flatnonzero(index["width"] == width)
        size = int(width) * BLOCK // 8
        packed = payload[index["start"][same].astype(np.int64)[:, None] + np.arange(size)]
        bits = np.zeros((len(same) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, width)
        out[same] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(len(same), BLOCK)
    own = exceptions[ends[low] : ends[high]]
    block = np.repeat(np.arange(len(index)), np.diff(ends[low : high + 1].astype(np.int64)))
    out[block, own["at"]] = own["above"]
    out += index["minimum"][:, None]
    return out.reshape(-1)[first - low * BLOCK : last - low * BLOCK]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> str:
    """Encodes ``docs`` (doc_id, text) in ascending ``doc_id`` order and returns the folder of the new files.

    Each document's ids end with ``end_id``.  Null texts are empty, rows without a ``doc_id`` come first, rows with
    the same one follow each other.  Segments are ordered by (part, segment).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, cache, number, held, docs_held = TaskContext.get().partitionId(), word_cache(tokenizer_path), 0, 0, []
        end = np.array([end_id], np.uint32)

        def segment() -> pa.RecordBatch:
            ids, keys = zip(*docs_held)
            own = np.concatenate([x for one in ids for x in (one, end)])
            known = np.array([k is not None for k in keys])
            data = encode_segment(own, np.array([k or 0 for k in keys]), known, np.array([len(x) + 1 for x in ids]))
            columns = [pa.array([part]), pa.array([number]), pa.array([len(own)]), pa.array([data], pa.binary())]
            return pa.record_batch(columns, ["part", "segment", "n_ids", "data"])

        for batch in batches:
            for rows in slices(batch):
                for key, ids in zip(rows.column(0).to_pylist(), cache.encode(rows.column(1))):
                    docs_held.append((ids, key))
                    held += len(ids) + 1
                    if held >= SEGMENT_IDS:
                        yield segment()
                        number, held = number + 1, 0
                        docs_held.clear()
        if docs_held:
            yield segment()

    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
        .repartitionByRange(partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    path = scratch_path(docs.sparkSession, "token-files")
    ordered.mapInArrow(encode, "part bigint, segment bigint, n_ids bigint, data binary").write.parquet(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids before it), n_tokens, ids_crc32 (little-endian 32-bit ids)."""
    stored = spark.read.schema("part bigint, segment bigint, n_ids bigint, data binary").parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own, ids = read_documents_table(data), memoryview(decode_range(data).astype("<u4")).cast("B")
                ends = np.cumsum(own["length"].astype(np.int64))
                starts = ends - own["length"].astype(np.int64)
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(own), part)),
                        pa.array(np.full(len(own), number)),
                        pa.array(own["doc_id"], mask=own["has_id"] == 0),
                        pa.array(starts),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    rows = stored.select("part", "segment", "data").mapInArrow(
        decode, "part bigint, segment bigint, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint"
    )
    # Ids before each segment: first within its part, then over the parts, of which there is one row each.
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    over = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    segments = stored.select("part", "segment", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("in_part"))
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(over), F.lit(0)).alias("before"))
    return (
        rows.join(segments, ["part", "segment"])
        .join(parts, "part")
        .select("doc_id", (F.col("before") + F.col("in_part") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in the token files, read back from them.  TOKENIZER_DIR names the default folder."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_token_files(spark, write_token_files(read_documents(spark, tables_dir), path))
