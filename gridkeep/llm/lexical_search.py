"""Ranked lexical search: the best documents for each of a set of query texts.

A document's score for a query is the sum of its terms' impacts.  An index row
folds a document into a sketch: terms hash to coordinates, and a coordinate
holds the most occurrences of any term there, which stands for the largest
impact, as more occurrences never lower it.  Looked up for a batch of queries
at once, sketches give upper bounds of all scores.  Exact scores are computed
in the order of falling bounds, until no bound reaches the worst score kept.

Each task keeps its own best documents per query, so the final ranking compares
a few rows per query and task.  Queries go through in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridkeep.llm.common import read_documents, slices, staged

#: Documents returned per query.
BEST = 10
#: Coordinates of a sketch, one byte each.
COORDINATES = 512
#: Queries scored together: bounds both what a task holds and what is sent to it.
BLOCK_QUERIES, BLOCK_BYTES = 512, 4 << 20
#: Documents bounded together.
DOCUMENTS = 4096
_MANY = 255  # a coordinate's largest value, read as no limit


def _folding() -> bytes:
    """Maps bytes of UTF-8 text: A-Z to a-z, every other ASCII character but digits and letters to a space."""
    table = bytearray(range(256))
    for code in range(128):
        table[code] = ord(chr(code).lower()) if chr(code).isalnum() else ord(" ")
    return bytes(table)


_FOLDING = _folding()


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, dictionary coded, and where each text's terms start (one more than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    folded = (texts.buffers()[2] or pa.py_buffer(b"")).to_pybytes()[offsets[0] : offsets[-1]].translate(_FOLDING)
    offsets = offsets - offsets[0]
    part = np.concatenate([[False], np.frombuffer(folded, np.uint8) != ord(" "), [False]])
    changes = np.zeros(len(folded) + 1, bool)
    changes[offsets] = True
    first, last = part[1:] & (~part[:-1] | changes), part[:-1] & (~part[1:] | changes)
    starts = np.flatnonzero(first)
    if not len(starts):
        return pa.array([], pa.large_string()).dictionary_encode(), np.zeros(len(texts) + 1, np.int64)
    # Terms and the gaps between them, in turn.
    bounds = np.stack([starts, np.flatnonzero(last)], axis=1).ravel()
    pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(folded)])
    coded = pieces.dictionary_encode()
    terms = pa.DictionaryArray.from_arrays(pa.array(coded.indices.to_numpy()[::2]), coded.dictionary)
    return terms, np.searchsorted(starts, offsets)


@dataclass
class Queries:
    """A block of queries: ids, their distinct terms, per query its terms' codes with their repeats, sketch width."""

    ids: list
    terms: list[str]
    codes: list[np.ndarray]
    repeats: list[np.ndarray]
    width: int

    @classmethod
    def of(cls, ids: list, texts: list[str | None], width: int = COORDINATES) -> Queries:
        words, starts = split_terms(pa.array(texts, pa.large_string()))
        known: dict[str, int] = {}
        spelled = words.dictionary.take(words.indices).to_pylist()
        counted = [Counter(spelled[a:b]) for a, b in zip(starts, starts[1:])]
        codes = [np.array([known.setdefault(t, len(known)) for t in c], np.int64) for c in counted]
        return cls(ids, list(known), codes, [np.array(list(c.values()), np.int64) for c in counted], width)

    def coordinates(self) -> np.ndarray:
        """Each term's coordinate in a sketch."""
        return (pd.util.hash_array(np.array(self.terms, object), categorize=False) % np.uint64(self.width)).astype(np.int64)


_INDEX = "doc_id bigint, n_terms bigint, sketch binary, codes array<int>, counts array<int>"


def index_documents(docs: DataFrame, queries: Queries) -> DataFrame:
    """One row per document: its number of terms, its sketch, and how often it holds each term of the queries."""
    asked, coordinates, width = pa.array(queries.terms, pa.large_string()), queries.coordinates(), queries.width

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                terms, starts = split_terms(rows.column(1))
                found = pc.fill_null(pc.index_in(terms.dictionary, value_set=asked), -1).to_numpy()
                code = found[terms.indices.to_numpy()].astype(np.int64)
                own = np.repeat(np.arange(len(rows)), np.diff(starts))
                held, counts = np.unique((own * len(asked) + code)[code >= 0], return_counts=True)
                own, code = np.divmod(held, max(1, len(asked)))
                sketch = np.zeros(len(rows) * width, np.uint8)
                np.maximum.at(sketch, own * width + coordinates[code], np.minimum(counts, _MANY).astype(np.uint8))
                offsets = pa.array(np.searchsorted(own, np.arange(len(rows) + 1)).astype(np.int32))
                ends = pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * width)
                yield pa.record_batch(
                    [
                        rows.column(0),
                        pa.array(np.diff(starts)),
                        pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(sketch)]),
                        pa.ListArray.from_arrays(offsets, pa.array(code.astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                    ],
                    ["doc_id", "n_terms", "sketch", "codes", "counts"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(index, _INDEX)


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds per unit of its weight, in millionths; ``length`` is 100 for a document of average length."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


class BestDocuments:
    """The best documents seen so far for each query of a block."""

    def __init__(self, queries: Queries, weights: np.ndarray, total_docs: int, total_terms: int, best: int):
        self._docs, self._terms, self._best, self._vocabulary = total_docs, max(1, total_terms), best, len(weights)
        sizes = np.array([len(c) for c in queries.codes], np.int64)
        self._first = np.concatenate([[0], np.cumsum(sizes)])
        self._codes = np.concatenate([*queries.codes, np.zeros(0, np.int64)])
        self._weights = weights[self._codes] * np.concatenate([*queries.repeats, np.zeros(0, np.int64)])
        self._lookup = np.zeros((queries.width, len(sizes)))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        np.add.at(self._lookup, (queries.coordinates()[self._codes], owner), self._weights)
        # Kept documents: query, score, whether there is an id, id.
        self.kept = np.zeros((4, 0), np.int64)
        self._least = np.ones(len(sizes), np.int64)  # what a score must reach

    def _exact(self, docs: np.ndarray, query: np.ndarray, length: np.ndarray, held: np.ndarray, counts: np.ndarray):
        """The scores of (document, query) pairs."""
        sizes = (self._first[query + 1] - self._first[query]).astype(np.int64)
        ends = np.cumsum(sizes)
        term = np.repeat(self._first[query] - ends + sizes, sizes) + np.arange(ends[-1])
        doc = np.repeat(docs, sizes)
        wanted = doc * self._vocabulary + self._codes[term]
        at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
        count = np.where(held[at] == wanted, counts[at], 0)
        return np.add.reduceat(self._weights[term] * impact(count, length[doc]), ends - sizes)

    def _keep(self, query, score, known, doc_id) -> None:
        """Adds scored documents and leaves the best of each query: highest score, then smallest id, no id last."""
        rows = np.concatenate([self.kept, [query, score, known, doc_id]], axis=1)
        rows = rows[:, np.lexsort((rows[3], -rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.kept = rows[:, rank < self._best]
        full = rows[:, rank == self._best - 1]
        self._least[full[0]] = full[1]

    def add(self, batch: pa.RecordBatch) -> None:
        """Takes up the documents of some index rows."""
        n = len(batch)
        ids, codes = batch.column("doc_id"), batch.column("codes")
        known = ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
        ids = ids.fill_null(0).to_numpy()
        own = np.repeat(np.arange(n), pc.list_value_length(codes).to_numpy())
        held = own * self._vocabulary + codes.flatten().to_numpy()
        if not len(held):
            return
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        length = 25 + 75 * batch.column("n_terms").to_numpy() * self._docs // self._terms
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(n, -1)
        most = np.zeros(sketch.shape)
        row, column = np.nonzero(sketch)
        count = sketch[row, column].astype(np.int64)
        most[row, column] = np.where(count < _MANY, impact(count, length[row]), 1_000_000)
        bounds = most @ self._lookup  # whole numbers below 2 ** 53, so exact
        order = np.argsort(-bounds, axis=0)
        going, at, width = np.arange(bounds.shape[1]), 0, self._best
        while at < n and len(going):
            docs = order[at : at + width, going]
            reached = bounds[docs, going] >= self._least[going]
            place, which = np.nonzero(reached)
            if len(place):
                doc, query = docs[place, which], going[which]
                score = self._exact(doc, query, length, held, counts)
                good = score > 0
                self._keep(query[good], score[good], known[doc[good]], ids[doc[good]])
            going = going[reached[-1]]  # bounds fall: the rest of the others lies below
            at, width = at + width, 2 * width


def _search_block(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    index = staged(index_documents(docs, queries), "search-index")
    totals = index.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    weight = F.floor(1000 * F.log((2 * F.lit(totals["docs"]) + 2) / (2 * F.col("count") + 1)))
    # As many rows as the block has distinct terms.
    rows = index.select(F.explode("codes").alias("code")).groupBy("code").count().select("code", weight.alias("weight")).collect()
    weights = np.zeros(len(queries.terms), np.int64)
    for row in rows:
        weights[row["code"]] = row["weight"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestDocuments(queries, weights, totals["docs"], totals["terms"], best)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                found.add(batch.slice(at, DOCUMENTS))
        query, score, known, doc_id = found.kept
        items = pa.array(queries.ids, pa.int64()).take(pa.array(query))
        yield pa.record_batch(
            [pa.array(query), items, pa.array(doc_id, mask=known == 0), pa.array(score)], ["query", "item_id", "doc_id", "score"]
        )

    local = index.mapInArrow(search, "query bigint, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _blocks(items: DataFrame, width: int) -> Iterator[Queries]:
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").toLocalIterator():
        length = len((row["text"] or "").encode())
        if ids and (len(ids) >= BLOCK_QUERIES or size + length > BLOCK_BYTES):
            yield Queries.of(ids, texts, width)
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += length
    yield Queries.of(ids, texts, width)


def search(docs: DataFrame, items: DataFrame, best: int = BEST, width: int = COORDINATES) -> DataFrame:
    """The ``best`` highest-scoring documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are folded.  Equal
    scores rank by ascending ``doc_id``, none last.  Null and empty texts have no terms: such a document is never
    found, such an item finds nothing.  Repeated rows are searched and ranked each on their own; other columns are
    ignored.  Without documents or items the result is empty.  A greater ``width`` of the sketches makes tighter bounds.
    """
    found = [staged(_search_block(docs, queries, best), "search-results") for queries in _blocks(items, width)]
    result = found[0]
    for block in found[1:]:
        result = result.unionByName(block)
    return result


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find where the corpus quotes it."""
    return search(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
