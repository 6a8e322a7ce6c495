"""Removal of long byte strings that occur more than once in a corpus.

A full suffix array of a corpus is many times its size, so suffixes are sampled
by content: of all runs of 32 bytes inside a 200-byte string, the one with the
least hash is the string's anchor.  Equal strings have equal anchors at equal
distances, so only suffixes that start at anchors need sorting, and only those
whose anchor recurs with different surroundings.  Tasks sort these suffixes,
exchange them as front-coded runs and merge the runs; strings that repeat come
out side by side.

An anchor in a passage that very many documents share has more surroundings
than one task can hold.  Its strings are dealt out one by one instead, by
anchor, distance and content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridkeep.llm.common import mixed, partitions, read_documents, rows_of, slices, staged, text_hash
from gridkeep.llm.suffix_merge import front_coded, merge_runs

#: Bytes of a repeated string, and of an anchor.
LENGTH, ANCHOR = 200, 32
#: Possible distances from the start of a string to its anchor.
REACH = LENGTH - ANCHOR + 1
#: Suffixes that a task sorts into one run, and that are compared at once after the merge.
RUN, COMPARED = 50_000, 20_000
#: Different surroundings of one anchor that a single task compares at most.
TOGETHER = 5_000
#: Neighbouring distances whose strings are first judged by the bytes that all of them have.
BLOCK = 13
_PIECE = 1 << 22
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
_BASE = np.uint64(0x5851F42D4C957F2D)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    words = data.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | words[step:] << np.uint64(8 * step)
    n = len(data) - ANCHOR + 1
    total = words[:n] * _FACTORS[0]
    for i in (1, 2, 3):
        total ^= (words[8 * i : 8 * i + n] + np.uint64(i)) * _FACTORS[i]
        total ^= total >> np.uint64(29)
    return mixed(total)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all 200-byte strings of ``data``: position, first and last start of its strings, and its hash."""
    found = []
    for base in range(0, max(0, len(data) - LENGTH + 1), _PIECE):
        hashes = _anchor_hashes(np.frombuffer(data, np.uint8)[base : base + _PIECE + LENGTH - 1])
        # The least hash and then the first position win: both in one number.
        least = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while reach * 2 <= REACH:
            least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
        least = np.minimum(least[: len(hashes) - REACH + 1], least[REACH - reach :])
        at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.append(first[1:], len(at)) - 1
        found.append((at[first] + base, first + base, last + base, hashes[at[first]]))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.zeros(0, np.int64) for _ in range(4))


def _find_anchors(docs: DataFrame) -> DataFrame:
    """One row per anchor: doc_id, text_hash, seed, surroundings, at, before, after (distances to its last and first start)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out, rows = [], []
                for i, text in enumerate(part.column(2).to_pylist()):
                    data = (text or "").encode()
                    at, first, last, seed = anchors(data)
                    around = [
                        hashlib.blake2b(data[a : b + LENGTH], digest_size=8, key=(p - a).to_bytes(2, "little")).digest()
                        for p, a, b in zip(at.tolist(), first.tolist(), last.tolist())
                    ]
                    out.append((seed.view(np.int64), np.frombuffer(b"".join(around), np.int64), at, at - last, at - first))
                    rows.append(np.full(len(at), i))
                columns = [pa.array(np.concatenate(x)) for x in zip(*out)]
                places = pa.array(np.concatenate(rows))
                keys = [part.column(0).take(places), part.column(1).take(places)]
                yield pa.record_batch(
                    keys + columns, ["doc_id", "text_hash", "seed", "around", "at", "least", "most"]
                )

    return docs.mapInArrow(
        find, "doc_id bigint, text_hash bigint, seed bigint, around bigint, at bigint, least bigint, most bigint"
    )


def _with_suffixes(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """text and _chosen_suffixes (a list) of each document that has suffixes in ``chosen``."""
    lists = chosen.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("seed", "around", "n", "at", "least", "most")).alias("suffixes")
    )
    rows = rows_of(docs, lists, "inner").dropDuplicates(["doc_id", "text_hash"])
    return rows.select("text", "_chosen_suffixes")


def _runs(docs: DataFrame, chosen: DataFrame, ranges: int) -> DataFrame:
    """Sorted, front-coded runs of the chosen suffixes, cut into ranges of their anchors' hashes: range, run.

    A string is the anchor's hash and the text from the anchor on; the payload is what identifies it and the text
    before the anchor.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, bytes]] = []

        def flush() -> pa.RecordBatch:
            held.sort()
            own: dict[int, list] = {}
            for entry in held:
                own.setdefault(int.from_bytes(entry[0][:4], "big") * ranges >> 32, []).append(entry)
            held.clear()
            return pa.record_batch(
                [pa.array(list(own), pa.int64()), pa.array(map(front_coded, own.values()), pa.binary())], ["range", "run"]
            )

        for batch in batches:
            for part in slices(batch):
                for text, suffixes in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    data = text.encode()
                    for x in suffixes:
                        at, seed = x["at"], x["seed"].to_bytes(8, "big", signed=True)
                        payload = x["around"].to_bytes(8, "big", signed=True) + bytes(
                            [min(x["n"], 2), x["least"], x["most"]]
                        )
                        held.append(
                            (seed + data[at : at - x["least"] + LENGTH], payload + data[at - x["most"] : at])
                        )
                    if len(held) >= RUN:
                        yield flush()
        if held:
            yield flush()

    return _with_suffixes(docs, chosen).mapInArrow(sort, "range bigint, run binary")


def repeated_starts(entries: list[tuple[int, bytes, bytes]]) -> np.ndarray:
    """For merged entries of whole anchors, whether the string that starts d bytes before the anchor repeats (row, d)."""
    n = len(entries)
    groups = np.cumsum([same < 8 + ANCHOR for same, _, _ in entries]).astype(np.uint64)
    width = REACH - 1 + LENGTH
    text = np.zeros((n, width), np.uint8)
    several, least, most = np.array([list(p[8:11]) for _, _, p in entries]).T
    for i, (_, string, payload) in enumerate(entries):
        left, right = np.frombuffer(payload, np.uint8, offset=11), np.frombuffer(string, np.uint8, offset=8)
        text[i, REACH - 1 - len(left) : REACH - 1] = left
        text[i, REACH - 1 : REACH - 1 + len(right)] = right
    columns = np.ascontiguousarray(text.T).astype(np.uint64) + np.uint64(1)
    top = np.uint64(pow(int(_BASE), LENGTH, 1 << 64))
    value = np.zeros(n, np.uint64)
    for column in columns[:LENGTH]:
        value = value * _BASE + column
    out = np.zeros((n, REACH), bool)
    for start in range(REACH):
        distance = REACH - 1 - start
        own = np.flatnonzero((least <= distance) & (distance <= most))
        keys = mixed(value[own] ^ mixed(groups[own]))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(own), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        out[own, distance] = twice | (several[own] > 1)
        if start + LENGTH < width:
            value = value * _BASE + columns[start + LENGTH] - top * columns[start]
    return out


def _merged(runs: DataFrame, ranges: int) -> DataFrame:
    """Runs merged by range: seed, around, and the first and last distance of each stretch of starts that repeat."""

    def merge(keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes, bytes]] = []

        def found() -> pa.RecordBatch:
            again = np.pad(repeated_starts(held), ((0, 0), (1, 1))).astype(np.int8)
            row, low = np.nonzero(np.diff(again, axis=1) == 1)
            high = np.nonzero(np.diff(again, axis=1) == -1)[1] - 1
            number = lambda data: int.from_bytes(data, "big", signed=True)
            columns = [
                pa.array([number(held[i][1][:8]) for i in row], pa.int64()),
                pa.array([number(held[i][2][:8]) for i in row], pa.int64()),
                pa.array(low),
                pa.array(high),
            ]
            held.clear()
            return pa.record_batch(columns, ["seed", "around", "low", "high"])

        runs = [run for batch in batches for run in batch.column(1).to_pylist()]
        for entry in merge_runs(runs):
            if len(held) >= COMPARED and entry[0] < 8 + ANCHOR:  # anchors stay together
                yield found()
            held.append(entry)
        if held:
            yield found()

    return runs.groupBy("range").applyInArrow(merge, "seed bigint, around bigint, low bigint, high bigint")


def _dealt_out(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """What ``_merged`` finds, for anchors with any number of surroundings: no task needs all strings of an anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                for text, suffixes in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    data = text.encode()
                    for at in range(0, len(suffixes), COMPARED):
                        own = suffixes[at : at + COMPARED]
                        columns = [pa.array([x[c] for x in own], pa.int64()) for c in ("seed", "around", "n", "least", "most")]
                        around = [data[x["at"] - x["most"] : x["at"] - x["least"] + LENGTH] for x in own]
                        yield pa.record_batch(
                            [*columns, pa.array(around, pa.binary())], ["seed", "around", "n", "least", "most", "bytes"]
                        )

    def repeated(rows: DataFrame, width: int) -> DataFrame:
        """Rows for which the bytes shared by the strings from ``distance`` on, ``width`` of them, occur again."""
        own = F.substring("bytes", F.col("most") - F.col("distance") + 1, F.lit(LENGTH - width + 1))
        keys = {"key": F.xxhash64("seed", "distance", own), "key_2": F.hash(own, "distance")}
        keyed = rows.withColumns(keys)
        twice = keyed.groupBy(*keys).agg(F.sum("n").alias("places")).where("places > 1")
        return keyed.join(twice, [*keys], "left_semi").drop(*keys)

    kinds = "seed bigint, around bigint, n bigint, least bigint, most bigint, bytes binary"
    places = staged(_with_suffixes(docs, chosen).mapInArrow(cut, kinds), "surroundings")
    blocks = F.expr(f"sequence(least - least % {BLOCK}, most, {BLOCK}L)")
    rows = staged(repeated(places.withColumn("distance", F.explode(blocks)), BLOCK), "repeated-blocks")
    single = F.expr(f"sequence(greatest(least, distance), least(most, distance + {BLOCK - 1}))")
    rows = repeated(rows.withColumn("distance", F.explode(single)), 1)
    # Distances in a row make one stretch; an anchor's surroundings have at most REACH of them.
    order = F.row_number().over(Window.partitionBy("seed", "around").orderBy("distance"))
    return (
        rows.select("seed", "around", "distance", (F.col("distance") - order).alias("stretch"))
        .groupBy("seed", "around", "stretch")
        .agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
        .drop("stretch")
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes of ``docs`` (doc_id, text_hash, text) that repeated strings cover: doc_id, text_hash, start, stop; may overlap."""
    places = _find_anchors(docs)
    kinds = places.groupBy("seed", "around").agg(F.count(F.lit(1)).alias("n"))
    seeds = kinds.groupBy("seed").agg(F.sum("n").alias("places"), F.count(F.lit(1)).alias("kinds")).where("places > 1")
    again = staged(places.join(seeds.select("seed", "kinds"), "seed"), "anchors")
    # Where all surroundings of an anchor are equal, all strings around it repeat.
    whole = again.where("kinds = 1").select(
        "doc_id", "text_hash", (F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least") + LENGTH).alias("stop")
    )

    def chosen(which: str) -> DataFrame:
        one = F.min(F.struct("doc_id", "text_hash", "at", "least", "most")).alias("one")
        kinds = again.where(which).groupBy("seed", "around").agg(F.count(F.lit(1)).alias("n"), one)
        return kinds.select("seed", "around", "n", "one.*")

    ranges = partitions(docs.sparkSession) * 4
    found = staged(_merged(_runs(docs, chosen(f"kinds > 1 AND kinds <= {TOGETHER}"), ranges), ranges), "repeats")
    if again.where(f"kinds > {TOGETHER}").head(1):
        found = found.union(staged(_dealt_out(docs, chosen(f"kinds > {TOGETHER}")), "dealt-repeats"))
    partly = again.where("kinds > 1").join(found, ["seed", "around"]).select(
        "doc_id", "text_hash", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + LENGTH).alias("stop")
    )
    return whole.union(partly)


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (the bytes that remain).

    Every byte goes that lies in a 200-byte string which also starts anywhere else, in the same document or another;
    all copies go.  Strings are judged on the input.  Null texts are empty.  Rows repeated whole are copies of each
    other.  An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_hash"), "text")
    spans = repeated_spans(rows).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                for key, text, spans in zip(*(column.to_pylist() for column in part.columns)):
                    data, kept, at, n_spans = (text or "").encode(), [], 0, 0
                    for span in sorted(spans or (), key=lambda s: s["start"]):
                        if span["start"] > at or not n_spans:
                            kept.append(data[at : span["start"]])
                            n_spans += 1
                        at = max(at, span["stop"])
                    rest = b"".join([*kept, data[at:]])
                    out.append((key, len(data), len(data) - len(rest), n_spans, hashlib.sha256(rest).hexdigest(), rest))
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    same = rows["doc_id"].eqNullSafe(spans["doc_id"]) & (rows["text_hash"] == spans["text_hash"])
    return rows.join(spans, same, "left").select(rows["doc_id"], "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document once long repeated strings are gone."""
    return without_repeats(read_documents(spark, tables_dir)).drop("kept")
