"""The manifest against trees built in plain Python, for subtrees of several heights."""

import zlib

import numpy as np
import pytest

from gridkeep.llm import merkle


def _leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return merkle.digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([merkle.digest(*last[i : i + 8]) for i in range(0, len(last), 8)])
    return levels


def _siblings(levels, at):
    path = []
    for level in levels[:-1]:
        first = at // 8 * 8
        path += ["".join(level[first:at]), "".join(level[at + 1 : first + 8])]
        at //= 8
    return path


def _altered(row):
    if row["doc_id"] is None or row["text"] is None or zlib.crc32(str(row["doc_id"]).encode()) % 3:
        return row["text"]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])


def expected_manifest(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        trees[lang].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r, r["text"])))
    own = {lang: _levels([_leaf(r, r["text"]) for r in trees[lang]]) for lang in order}
    top = _levels([own[lang][-1][0] for lang in order])
    root = top[-1][0]
    for number, lang in enumerate(order):
        for at, row in enumerate(trees[lang]):
            path = _siblings(own[lang], at) + _siblings(top, number)
            folded = merkle.fold(_leaf(row, _altered(row)), path)
            yield row["doc_id"], own[lang][0][at], own[lang][-1][0], root, merkle.digest(*path), folded, folded == root


@pytest.mark.parametrize("height", [1, 2, 4])
def test_manifest_equals_plain_trees(spark, height):
    # Made up for the test: null fields, repeated rows, missing ids, a language of one document, clashing names.
    text = [None, "", "ABC déf", "plain", "Long " * 500]
    rows = [(i, text[i % 5], [None, "ca", "ca", "es"][i % 4], "s", i, "x") for i in range(300)]
    rows += [(None, "no id", "ca", None, None, "x"), (7, "Again", "es", "s", 1, "x"), (7, "Again", "es", "s", 1, "x"), (900, "Ü", "é", "s", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, tree string")
    found = [tuple(r) for r in merkle.manifest(docs, merkle.tampered_text(), height).collect()]
    assert sorted(found, key=str) == sorted(expected_manifest([r.asDict() for r in docs.collect()]), key=str)
    assert {verified for *_, verified in found} == {True, False}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    assert merkle.manifest(docs).collect() == []


@pytest.mark.parametrize("height", range(6))
def test_every_node_has_its_own_place(height):
    places = [merkle.addresses(height, depth, np.arange(8**depth)) for depth in range(height + 1)]
    assert np.array_equal(np.sort(np.concatenate(places)), np.arange(merkle.tree_size(height)))
