"""Piece ids and decoded texts against the sentencepiece library itself."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from gridkeep.llm import sentence_pieces as sp

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), sp.MODEL_FILE)

# Made up for the test: spaces in every place, characters without a piece, control names, long units.
ODD = [None, "", " ", "     ", "a b", "a  b ", " a", "\n", "\t", "a\nb\n\n c", "▁", "a▁b", "ﬁ ½ é 　x", "a\0b", "<s> </s> <0x41>",
       "😀 ꙮ", "x" * 100, "the" * 40 + " the", "漢字仮名" * 20, " " * 37]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_merges_equal_the_library(library, monkeypatch):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choice("aàe tn\n  ▁xꙮ漢sthi") for _ in range(draw.randrange(80))) for _ in range(2000)]
    coder = sp.PieceCoder(MODEL)
    agreed = []
    check = coder.agrees
    monkeypatch.setattr(coder, "agrees", lambda *args: agreed.append(check(*args)) or True)  # its own ids, whatever the check says
    assert [ids.tolist() for ids in coder.encode(pa.array(texts))] == library.encode([t or "" for t in texts])
    assert agreed == [True]


def test_a_wrong_merge_is_noticed(library):
    coder = sp.PieceCoder(MODEL)
    coder._joins = coder._joins[::-1].copy()
    texts = ["some text", "another one"]
    assert [ids.tolist() for ids in coder.encode(pa.array(texts))] == library.encode(texts)


def test_documents_with_odd_rows(spark, library):
    rows = [(i, t, "kept out") for i, t in enumerate(ODD)] + [(None, "no id", ""), (3, "     ", ""), (3, "     ", "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    found = sorted((r.doc_id is None, r.doc_id or 0, r.ids, r.decoded) for r in sp.encode_and_decode(docs, MODEL).collect())
    expected = [library.encode(t or "") for _, t, _ in rows]
    assert found == sorted((i is None, i or 0, ids, library.decode(ids)) for (i, _, _), ids in zip(rows, expected))
    assert sp.encode_and_decode(docs.limit(0), MODEL).count() == 0


def test_digests(spark, sf_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()}
    found = sp.piece_codes(spark, sf_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
