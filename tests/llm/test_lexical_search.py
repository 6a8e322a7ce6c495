"""Ranked search against scores computed for every pair of item and document."""

import math
import random
import re
from collections import Counter

import pytest

from gridkeep.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected_ranks(docs, items, best=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    for item_id, text in items:
        scores = []
        for doc_id, counts in counted:
            length = 25 + 75 * counts.total() * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                for t in terms(text)
                if counts[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:best], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("width, queries_at_once", [(512, 512), (3, 2)])
def test_search_equals_scoring_everything(spark, monkeypatch, width, queries_at_once):
    # Narrow sketches make loose bounds; few queries at once make several blocks.
    monkeypatch.setattr(ls, "BLOCK_QUERIES", queries_at_once)
    draw = random.Random(3)
    words = ["the", "of", "Ü1", "één", "x", "Rare", "word9", "漢字", "a-b", "A_b"]
    docs = [(i, " ".join(draw.choices(words, [50, 30, 9, 5, 5, 1, 2, 1, 3, 3], k=draw.randrange(60)))) for i in range(400)]
    # Made up for the test: no text, no terms, no id, repeated rows, one term far more than 255 times.
    docs += [(1000, None), (1001, ""), (1002, "-- !"), (None, "Rare rare"), (5, "word9 x"), (5, "word9 x"), (1003, "rare " * 5000)]
    items = [(1, "the rare WORD9"), (2, "the the of"), (3, None), (4, "nowhere"), (5, "漢字 Ü1 x x"), (5, "één")]
    found = ls.search(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id int, text string, codes string"),
        spark.createDataFrame(items, "item_id int, text string"),
        width=width,
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected_ranks(docs, items), key=str)


def test_nothing_to_search(spark):
    some = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert ls.search(some.limit(0), items).collect() == []
    assert ls.search(some, items.limit(0)).collect() == []


def test_benchmark_search(spark, sf_dir):
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = expected_ranks([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(map(tuple, ls.benchmark_search(spark, sf_dir).collect())) == sorted(expected)
