"""Repeated rows, missing ids, clashing names and missing values in the corpus operators, and the whole pipeline."""

import datetime as dt
import random
from collections import Counter

import pytest

import corpus_pipeline
from gridkeep.llm import exact_dedup, mixing, near_dedup, resharding, revisits

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def _prose(words, seed):
    return " ".join(random.Random(seed).choices([a + b + c for a in "blt" for b in "aeiou" for c in "mnrs"], k=words))


def _near(text):
    words = text.split()
    return " ".join(["other", *words[1:]])


@pytest.mark.parametrize("ids", [(1, 1), (1, 2), (2, 1), (None, None), (None, 5)])
def test_one_near_duplicate_stays(spark, ids):
    text = _prose(200, 1)
    rows = [(ids[0], text), (ids[1], _near(text)), (9, _prose(50, 2)), (9, _prose(50, 2)), (7, None), (8, "")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(r.doc_id for r in kept) == Counter([min((i for i in ids if i), default=None), 9, 7, 8])


def test_repeated_rows_keep_clashing_columns(spark):
    rows = [(1, "a b", "x", 1, "s"), (1, "a b", "x", 1, "s"), (2, "c", "y", 2, "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, content string, copy int, source string")
    docs = docs.withColumn("_content", docs.content).withColumn("_copy", docs["copy"])
    dropped = exact_dedup.drop_copies(docs)
    assert dropped.columns == docs.columns
    assert sorted((r.doc_id, r.content, r._content) for r in dropped.collect()) == [(1, "x", "x"), (2, "y", "y")]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r["_copy"] for r in mixed.collect()} <= {1, 2}


def test_rows_without_a_shard_are_dealt_too(spark):
    docs = spark.createDataFrame([(i, "t" * (i % 9), None if i % 3 else i % 4) for i in range(200)], "doc_id int, text string, old int")
    rows = resharding.reshard(docs, "old", n_shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(200))
    assert all(r.moved for r in rows if r.old is None)


def test_undated_captures_confirm_nothing(spark):
    day, tag = dt.datetime(2023, 1, 1), {"ETag": "1"}
    rows = [("full", "http://a/", None, 200, tag, 5), ("again", "http://a/", day, 304, tag, None), ("undated", "http://a/", None, 304, tag, None)]
    schema = "record_id string, url string, date timestamp, status int, headers map<string, string>, body_length int"
    found = {r.record_id: r.outcome for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"again": "missing", "undated": "missing"}


def test_pipeline_on_odd_documents(spark, tmp_path):
    # Made up for the test: toxic labels follow one invented word; null, empty, long, copied and nearly copied texts.
    texts = [f"{_prose(40, i)} {'grumblosh' if i % 4 == 0 else 'plain'} {_prose(5, -i - 1)}" for i in range(400)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    long = _prose(20_000, 999)
    extra = [None, "", long, long, _near(long), texts[1], texts[1].replace(" ", "\n")]
    rows = [(i, t, None if i % 50 == 0 else "en", "s1" if i % 3 else None, len(t or ""), i) for i, t in enumerate(texts + extra)]
    docs = spark.createDataFrame(rows, SCHEMA + ", ids int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns, name
        if name != "mixing":
            assert kept.exceptAll(before).isEmpty(), name
    left = Counter(r.doc_id for r in kept.collect())
    assert not [i for i in left if i < 400 and i % 4 == 0]
    assert len({402, 403, 404} & set(left)) == 1 and len({1, 405, 406} & set(left)) <= 1
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences.count() > 0


def test_stages_take_an_empty_table(spark, sf_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, sf_dir).count() == 0, name
