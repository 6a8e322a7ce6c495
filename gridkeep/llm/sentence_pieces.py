"""SentencePiece encoding and decoding for merge-type vocabularies.

A text starts as single characters.  An agenda holds every pair of neighbours
whose joined spelling is a piece; the pair with the best score, the leftmost
among equals, is joined next, which puts its new neighbours on the agenda.
Characters without a piece become byte pieces.

No piece continues across the front of a word, so texts are cut there and each
distinct unit of a batch is encoded once.  Short units of one length share
agendas that are worked off side by side; a long one has its own heap.  The
library encodes the same units in the same Arrow batch; should any id differ,
its ids for the whole texts count.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.llm.common import read_documents, slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces spell a space
#: Units up to this many characters share agendas; longer ones use a heap each.
SHORT = 32
#: Text handled at once: the more, the fewer units come again.
SLICE_BYTES = 8 << 20
_NEVER = np.iinfo(np.int64).max


class PieceCoder:
    """Encodes texts to piece ids by score-ordered merges, as the library does."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = self.library.get_piece_size()
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte)
        pieces = {self.library.id_to_piece(i): i for i in range(size) if not any(test(i) for test in special)}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces):
            raise ValueError("pieces of this vocabulary cross the front of a word")
        self._byte_ids = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if (self._byte_ids == self.library.unk_id()).any():
            raise ValueError("this vocabulary has no byte pieces")
        # A character without a piece has the symbol -1 - its code point.
        self._symbols = -1 - np.arange(0x110000, dtype=np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        self._symbols[ord(" ")] = self._symbols[ord(SPACE)]
        # Equal scores share a place, so that the leftmost of equal pairs is joined first.
        scores = {piece: self.library.get_score(i) for piece, i in pieces.items()}
        place = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        joins = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = (self._symbol(part, pieces) for part in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    joins[self._pair(left, right)] = (place[scores[piece]] << 32) + i
        self._pairs = np.array(sorted(joins), np.int64)
        self._joins = np.array([joins[pair] for pair in self._pairs.tolist()], np.int64)

    def _symbol(self, spelling: str, pieces: dict[str, int]) -> int | None:
        return int(self._symbols[ord(spelling)]) if len(spelling) == 1 else pieces.get(spelling)

    @staticmethod
    def _pair(left, right):
        return (left << 32) + right

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair its place on the agenda, with the joined symbol in the low half; ``_NEVER``: not a piece."""
        pairs = self._pair(left, right)
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._joins[at], _NEVER)

    def _merge_rows(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges units of one length, a row each; yields row numbers with their final symbols as rows finish."""
        rows = np.arange(len(symbols))
        joins = self._look_up(symbols[:, :-1], symbols[:, 1:])
        while symbols.shape[1] > 1:
            best = (joins >> 32).argmin(axis=1)
            first = joins[np.arange(len(rows)), best]
            going = first != _NEVER
            if not going.all():
                yield rows[~going], symbols[~going]
                rows, symbols, joins, best, first = (x[going] for x in (rows, symbols, joins, best, first))
            if not len(rows):
                return
            symbols[np.arange(len(rows)), best] = first & 0xFFFFFFFF
            # The joined pair's right symbol leaves its row, and the pair leaves the agenda.
            kept = np.arange(symbols.shape[1]) != best[:, None] + 1
            symbols = symbols[kept].reshape(len(rows), -1)
            joins = joins[np.arange(joins.shape[1]) != best[:, None]].reshape(len(rows), -1)
            for left in (best - 1, best):  # the pairs on both sides of the new symbol
                own = np.flatnonzero((left >= 0) & (left < joins.shape[1]))
                at = left[own]
                joins[own, at] = self._look_up(symbols[own, at], symbols[own, at + 1])
        yield rows, symbols

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merges one unit of any length with a heap."""
        own = symbols.tolist()
        before, after = list(range(-1, len(own) - 1)), list(range(1, len(own) + 1))
        joins = self._look_up(symbols[:-1], symbols[1:]).tolist()
        agenda = [(join >> 32, i, own[i], own[i + 1], join) for i, join in enumerate(joins) if join != _NEVER]
        heapq.heapify(agenda)
        while agenda:
            _, at, left, right, join = heapq.heappop(agenda)
            other = after[at]
            if own[at] != left or other >= len(own) or own[other] != right:
                continue  # one of the two has been joined to another since
            own[at], own[other] = join & 0xFFFFFFFF, None
            after[at] = after[other]
            if after[at] < len(own):
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < len(own):
                    pair = own[first], own[after[first]]
                    join = int(self._look_up(*pair))
                    if join != _NEVER:
                        heapq.heappush(agenda, (join >> 32, first, *pair, join))
        return np.array([x for x in own if x is not None], np.int64)

    def units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units one after another, and where each unit's ids start (one more entry than units)."""
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        starts = np.cumsum(lengths) - lengths
        symbols = self._symbols[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        owners, found = [], []
        for length in np.unique(lengths[lengths <= SHORT]):
            same = np.flatnonzero(lengths == length)
            for rows, final in self._merge_rows(symbols[starts[same][:, None] + np.arange(length)]):
                owners.append(np.repeat(same[rows], final.shape[1]))
                found.append(final.ravel())
        for i in np.flatnonzero(lengths > SHORT):
            final = self._merge_long(symbols[starts[i] : starts[i] + lengths[i]])
            owners.append(np.full(len(final), i))
            found.append(final)
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(units) + 1, np.int64)
        owner, ids = np.concatenate(owners), np.concatenate(found)
        order = np.argsort(owner, kind="stable")
        owner, ids = owner[order], ids[order]
        bare = np.flatnonzero(ids < 0)
        if len(bare):
            spelled = [chr(-1 - int(c)).encode() for c in ids[bare]]
            sizes = np.ones(len(ids), np.int64)
            sizes[bare] = [len(s) for s in spelled]
            owner, ids = np.repeat(owner, sizes), np.repeat(ids, sizes)
            ids[ids < 0] = self._byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        bounds = np.searchsorted(owner, np.arange(len(units) + 1))
        return ids.astype(np.int32), bounds

    def agrees(self, units: list[str], ids: np.ndarray, bounds: np.ndarray, at_once: int = 64) -> bool:
        """Whether the library gives the same ids.  Line feeds, which no piece spans, part the units of a text."""
        parts = range(0, len(units), at_once)
        given = self.library.encode(["\n" + "\n".join(units[i : i + at_once]) for i in parts], num_threads=1)
        # The library puts a space before each text, and each unit follows a line feed.
        expected = np.insert(ids, bounds[:-1], self._byte_ids[ord("\n")])
        first = bounds[:-1:at_once] + np.arange(0, len(units), at_once)
        expected = np.insert(expected, first, self._symbols[ord(SPACE)])
        return np.array_equal(np.fromiter(itertools.chain.from_iterable(given), np.int32), expected)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        full = pc.greater(pc.binary_length(texts), 0)
        first = pc.if_else(full, pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string()))
        spaced = pc.binary_join_element_wise(first, texts, pa.scalar("", pa.large_string()))
        offsets = np.frombuffer(spaced.buffers()[1], np.int64, len(spaced) + 1, 8 * spaced.offset)
        data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        # Units start at each text, at the first of some spaces, and before and after a line feed.
        space, feed = data == ord(" "), data == ord("\n")
        fresh = np.concatenate([space | feed, [False]])
        fresh[1:-1] &= ~space[:-1] | feed[1:]
        fresh[1:] |= feed
        fresh[offsets] = True
        cuts = np.flatnonzero(fresh)
        if len(cuts) < 2:
            return [np.zeros(0, np.int32)] * len(texts)
        buffers = [None, pa.py_buffer(cuts.astype(np.int64)), spaced.buffers()[2]]
        coded = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers).dictionary_encode()
        units = coded.dictionary.to_pylist()
        ids, bounds = self.units(units)
        if not self.agrees(units, ids, bounds):
            return [np.array(x, np.int32) for x in self.library.encode(texts.to_pylist(), num_threads=1)]
        at = coded.indices.to_numpy()
        lengths = np.diff(bounds)[at]
        ends = np.cumsum(lengths)
        flat = ids[np.repeat(bounds[at] - ends + lengths, lengths) + np.arange(ends[-1])]
        parts = np.concatenate([[0], ends])[np.searchsorted(cuts, offsets)]
        return [flat[a:b] for a, b in zip(parts, parts[1:])]


@functools.lru_cache(maxsize=2)
def piece_coder(model_path: str) -> PieceCoder:
    """The worker's own coder for a model file; it holds the vocabulary only."""
    return PieceCoder(model_path)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document its piece ids and the text that they decode to: doc_id, ids, decoded.

    Null and empty texts have no ids and decode to an empty text.  Repeated rows and rows without a ``doc_id`` are
    kept, an empty table gives an empty result, and other columns of ``docs`` are ignored.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model_path)
        for batch in batches:
            for rows in slices(batch, SLICE_BYTES):
                found = coder.encode(rows.column(1))
                decoded = [coder.library.decode(ids.tolist()) if len(ids) else "" for ids in found]
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.record_batch([rows.column(0), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    return plain.mapInArrow(code, "doc_id bigint, ids array<int>, decoded string")


def piece_codes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text decoded from them.

    TOKENIZER_DIR names the default folder of the model.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_and_decode(read_documents(spark, tables_dir), path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
