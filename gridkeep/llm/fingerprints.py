"""Document fingerprints by consistent weighted sampling.

A document is a set of words, each weighted by the characters that it covers in
the text.  For every sample, each word draws gamma variates that depend on the
word and the sample only, and the word with the least derived value wins.  Two
documents draw the same winner with a probability equal to their generalised
Jaccard similarity, the sum of the smaller weights over the sum of the larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.llm.common import mixed, partitions, read_documents, slices, split_words

#: Samples in a fingerprint, 16 bits each.
SAMPLES = 128
#: (Word, document) pairs handled at once, and weighted words whose samples are drawn at once.
_PAIRS, _DRAWN = 1 << 16, 128


def _gamma(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Gamma(2, 1) variates from two whole numbers of ``bits`` bits each; odd ones keep both ends of the range out."""
    one, scale = np.uint64(1), np.float32(2.0**-bits)
    return -np.log((a | one).astype(np.float32) * scale * ((b | one).astype(np.float32) * scale))


class WeightedSampler:
    """Signatures of weighted word sets.  Variates are made from hashes of word and sample."""

    def __init__(self, samples: int = SAMPLES, seed: int = 1):
        self._keys = mixed(np.arange(1, samples + 1, dtype=np.uint64) + np.uint64(seed << 32))
        self._space = np.empty((_PAIRS, samples), np.float32)

    def _draws(self, hashes: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        """Every sample of each weighted word; the least value of a text also tells which word and level drew it."""
        first = mixed(hashes[:, None] ^ self._keys)
        second = mixed(first + self._keys)
        # Of 128 bits, 21 and 21 make the rate, 22 the shift, 24 and 24 the value c; -ln(u * v) is gamma(2, 1).
        rate = _gamma(first >> np.uint64(43), first >> np.uint64(22) & np.uint64((1 << 21) - 1), 21)
        shift = (first & np.uint64((1 << 22) - 1)).astype(np.float32) * np.float32(2.0**-22)
        log_c = np.log(_gamma(second >> np.uint64(40), second >> np.uint64(8) & np.uint64((1 << 24) - 1), 24))
        level = log_weights[:, None] / rate
        level += shift
        np.floor(level, out=level)
        level -= shift
        level += 1
        level *= rate
        return np.subtract(log_c, level, out=level)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """One row of 16-bit samples per text.  Texts without words, null ones included, all get the same row."""
        words, starts = split_words(texts)
        least = np.full((len(texts), len(self._keys)), np.inf, np.float32)
        names = words.dictionary
        hashes = mixed(hash_array(np.array(names.to_pylist(), dtype=object), categorize=False)) if len(names) else None
        lengths = pc.utf8_length(names).to_numpy()
        texts_of = np.repeat(np.arange(len(texts)), np.diff(starts))
        pairs, counts = np.unique(texts_of * len(names) + words.indices.to_numpy(), return_counts=True)
        for low in range(0, len(pairs), _PAIRS):
            texts_of, word = np.divmod(pairs[low : low + _PAIRS], len(names))
            # Texts share most of their words, so each word and count is drawn once.
            most = counts[low : low + _PAIRS].max() + 1
            weighted, place = np.unique(word * most + counts[low : low + _PAIRS], return_inverse=True)
            word, count = np.divmod(weighted, most)
            log_weights = np.log(count * lengths[word]).astype(np.float32)
            for at in range(0, len(word), _DRAWN):
                part = slice(at, min(at + _DRAWN, len(word)))
                self._space[part] = self._draws(hashes[word[part]], log_weights[part])
            filled, firsts = np.unique(texts_of, return_index=True)
            for text, a, b in zip(filled.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(place)]):
                np.minimum(least[text], self._space[place[a:b]].min(axis=0), out=least[text])
        return (mixed(least.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal samples, an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=-1)


def beside_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) so dealt that each task can pair its rows with the next ones in descending ``doc_id`` order.

    Ids are cut into ranges, one per task.  Each range also gets the first row of the range after it, marked as
    ``borrowed``; the last range gets the very first row.  Rows come sorted by range, own rows first.  Texts cross the
    network once; the driver sees one id per range.
    """
    n = partitions(docs.sparkSession)
    # Rows without an id follow all others.
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("_key"))
    cuts = keyed.select(F.col("_key").cast("double")).approxQuantile("_key", [i / n for i in range(1, n)], 0.1 / n)
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(
        keyed.withColumn("_at", F.col("_key").cast("double"))
    )
    firsts = ranged.groupBy("_range").agg(F.max("_key").alias("key")).orderBy(F.desc("_range")).collect()
    borrower = F.lit(None).cast("double")
    pairs = [(row["key"], firsts[i - 1]["_range"]) for i, row in enumerate(firsts)]
    if pairs:
        borrower = F.element_at(F.create_map(*(F.lit(x) for pair in pairs for x in pair)), F.col("_key"))
    to = F.array_compact(
        F.array(
            F.struct(F.col("_range").alias("to"), F.lit(False).alias("borrowed")),
            F.when(borrower.isNotNull(), F.struct(borrower.alias("to"), F.lit(True).alias("borrowed"))),
        )
    )
    return (
        ranged.select("doc_id", "text", "_key", F.explode(to).alias("_to"))
        .select("doc_id", "text", "_key", "_to.*")
        .repartitionByRange(n, "to")
        .sortWithinPartitions("to", "borrowed", F.desc("_key"), F.xxhash64("text"))
        .select("doc_id", "text", "to", "borrowed")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_pairs(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and their likeness to each other and to the next document.

    The next document is the one with the next smaller ``doc_id``; after the last comes the first.  The edited copy
    has its last half replaced by the start of the next document.  Null texts are empty; all texts without words have
    the same fingerprint.  Rows with the same ``doc_id`` follow each other.  An empty table gives no rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, last = WeightedSampler(samples), None

        def rows() -> Iterator[list[tuple]]:
            for batch in batches:
                for part in slices(batch, 2 << 20):
                    yield list(zip(*(column.to_pylist() for column in part.columns)))

        for part in rows():
            held = ([last] if last else []) + part
            last = held[-1]
            texts = [text or "" for _, text, _, _ in held]
            own = [i for i in range(len(held) - 1) if not held[i][3] and held[i][2] == held[i + 1][2]]
            if not own:
                continue
            changed, at = [edited(texts[i], texts[i + 1]) for i in own], np.array(own)
            prints = sampler.signatures(pa.array(texts + changed, pa.large_string()))
            edits = prints[len(texts) :]
            yield pa.record_batch(
                [
                    pa.array([held[i][0] for i in own], pa.int64()),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in changed]),
                    pa.array([prints[i].tobytes().hex() for i in own]),
                    pa.array([x.tobytes().hex() for x in edits]),
                    pa.array(likeness(prints[at], edits)),
                    pa.array(likeness(prints[at], prints[at + 1])),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return beside_next(docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))).mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with how near each is to an edited copy and to its neighbour."""
    return fingerprint_pairs(read_documents(spark, tables_dir).select("doc_id", "text"))
