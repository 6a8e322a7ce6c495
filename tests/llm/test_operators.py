"""Corpus operators against brute force on small made-up rows, odd rows and empty tables included."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridkeep.llm import exact_dedup, fingerprints, mixing, near_dedup, packing, repeated_text, resharding, revisits
from gridkeep.llm import suffix_merge, token_files, toxicity, wordcache
from tests.compare import assert_same

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, kept boolean, shard string"
VOCABULARY = [a + b + c for a in ("ba", "to", "ri") for b in ("lo", "ne", "su") for c in ("m", "k", "ta", "x")]


def _prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, a shared passage, odd white space, null, empty and one long text."""
    long, passage = _prose(400, 1), _prose(60, 2)
    edited = long.split()
    edited[50] = "other"
    own = [_prose(30, i) for i in range(10, 25)]
    return [long, long, " ".join(edited), long.replace(" ", "\n", 3), f"{own[0]} {passage}", f"{passage} {own[1]}",
            None, "", " \t\n", "one", "ONE", "é à", "é  à", *own[2:], _prose(9000, 3)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "xx", f"s{i % 4}" if i % 7 else None, 0, True, "a") for i, t in enumerate(texts)]
    rows.append((None, "no id", "xx", "s1", 0, None, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return [w for w in "".join(c if c not in " \t\n\v\f\r" else " " for c in text or "").split(" ") if w]


def test_exact_groups(docs, texts, empty):
    rows = {r.doc_id: r for r in exact_dedup.exact_groups(docs, salts=3).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join(_words(text))].append((-len(text or ""), i * 3))
    for content, own in groups.items():
        for _, i in own:
            assert (rows[i].keep_id, rows[i].group_size) == (min(own)[1], len(own))
            assert rows[i].kept == (i == min(own)[1])
            assert rows[i].text_sha256 == hashlib.sha256(content.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups) + 1
    assert exact_dedup.exact_groups(empty).count() == 0


def test_exact_duplicates_match_sql(spark, sf_dir):
    assert_same(exact_dedup.exact_duplicates(spark, sf_dir), exact_dedup.EXACT_DUPLICATES_SQL, sf_dir)


def _near_groups(texts, run):
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        words = _words((text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(words[i : i + run]) for i in range(max(1, len(words) - run + 1))} if words else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    return [(i * 3, len(s), parent[i] * 3) for i, s in enumerate(sets)]


@pytest.mark.parametrize("run", [4, 5])
def test_near_groups(spark, docs, texts, empty, run):
    rows = near_dedup.near_groups(docs, run).where("doc_id IS NOT NULL").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == _near_groups(texts, run)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_dedup.near_groups(empty, run).count() == 0
    base = _prose(120, 5).split()
    chain = []  # each differs from the next in one more word, so links lead from one end to the other
    for i in range(30):
        base[4 * i] = f"new{i}"
        chain.append(" ".join(base))
    linked = spark.createDataFrame([(i * 3, t) for i, t in enumerate(chain)], "doc_id bigint, text string")
    found = near_dedup.near_groups(linked, run).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == _near_groups(chain, run)


@pytest.mark.parametrize("run", [4, 5])
def test_edited_copies_that_are_not_linked_are_hardly_compared(spark, monkeypatch, run):
    # Made up for the test: copies of one text with five other words each; every tenth has a twin with one more.
    base, texts = [f"word{i}" for i in range(150)], []
    for i in range(80):
        words = list(base)
        for k in range(5):
            words[5 + 28 * k + (7 * i + 3 * k * i) % 25] = f"new{i}-{k}"
        texts.append(" ".join(words))
        if i % 10 == 0:
            texts.append(" ".join([*words[:-1], "end"]))
    compared, confirmed = [], near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, *a: compared.append(pairs.count()) or confirmed(pairs, *a))
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = near_dedup.near_groups(docs, run).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == _near_groups(texts, run)
    assert compared[-1] < 2 * len(texts)


def test_documents_with_scattered_edits_stay(spark):
    words = [f"word{i}" for i in range(360)]
    edited = [f"new{i}" if i % 40 == 20 else w for i, w in enumerate(words)]  # 78 % of the five-word runs are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id bigint, text string")
    assert near_dedup.drop_near_duplicates(docs).count() == 2


def test_mix_reaches_targets(docs, texts, empty):
    rows = mixing.mix(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r["copies"] in (0, 1, 2) and r.taken == r["copies"] * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    total = sum(r.size for r in rows)
    assert total == sum(len(_words(t)) for t in texts) + 2
    assert sum(target.values()) == pytest.approx(1.5 * total)
    longest = max(r.size for r in rows)
    assert all(abs(taken[s] - target[s]) <= longest for s in target)
    assert sorted(rows) == sorted(mixing.mix(docs).collect()) if None not in target else True
    assert mixing.mix(empty).count() == 0


@pytest.mark.parametrize("first_rest", [0, 20, mixing.FIRST_REST])
def test_fill_budget_is_optimal(monkeypatch, first_rest):
    monkeypatch.setattr(mixing, "FIRST_REST", first_rest)
    draw = random.Random(4)
    for _ in range(1000):
        unit = draw.choice([1, 1, 3])
        lengths = [unit * n for n in sorted(draw.sample(range(40), draw.randint(1, 5)))]
        counts = [draw.choice([1, 2, 4, 60]) for _ in lengths]
        budget = draw.randint(0, sum(n * k for n, k in zip(lengths, counts)))
        taken = mixing.fill_budget(lengths, counts, budget)
        assert all(0 <= t <= k for t, k in zip(taken, counts))
        sums = {0}
        for n, k in zip(lengths, counts):
            sums = {s + n * i for s in sums for i in range(k + 1) if s + n * i <= budget}
        assert sum(n * t for n, t in zip(lengths, taken)) == max(sums)


def test_reshard(docs, texts, empty):
    numbered = docs.selectExpr("doc_id", "text", "CAST(coalesce(doc_id, 0) % 2 AS int) AS old")
    rows = resharding.reshard(numbered, "old", n_shards=3).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert resharding.reshard(empty.selectExpr("doc_id", "text", "0 AS old"), "old").count() == 0


def test_reshard_keeps_all_columns(docs):
    named = docs.selectExpr("*", "0 AS old", "n_chars AS _block", "lang AS `row`", "source AS `a.b`")
    files = resharding.reshard(named, "old", n_shards=3)
    names = ["old_shard" if c == "shard" else c for c in named.columns]
    assert files.columns == [*names, "slot", "moved", "shard"]
    assert Counter(tuple(r)[: len(names)] for r in files.collect()) == Counter(map(tuple, named.collect()))


def test_min_cost_flow_moves_least():
    draw = random.Random(5)
    for _ in range(40):
        n, m = draw.randint(1, 6), draw.randint(1, 6)
        supplies = [draw.randint(0, 50) for _ in range(n)]
        capacities = [sum(supplies) // m + (j < sum(supplies) % m) for j in range(m)]
        costs = np.array([[float(i != j) for j in range(m)] for i in range(n)])
        flow = resharding.min_cost_flow(supplies, capacities, costs)
        assert flow.sum(axis=1).tolist() == supplies and flow.sum(axis=0).tolist() == capacities
        assert (flow * costs).sum() == sum(supplies) - sum(min(supplies[i], capacities[i]) for i in range(min(n, m)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_equals_whole_texts(name, texts):
    odd = [*texts, " a", "a  b", "a\n\nb", "don't\n'tis", "x\0y", "<|endoftext|> hi", "日本 語", "a b ", "..,, !!"]
    cache = wordcache.WordCache(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for got, want in zip(cache.encode(pa.array(odd)), cache.whole([t or "" for t in odd])):
        assert np.array_equal(got, want)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together(name):
    # Invented words, with marks, accents, contractions and case that could run into their neighbours.
    odd = ["don't", "'s", "É", "e\u0301", "\u0301x", "İz", "ß", "ẞ", "x\x01y", "\x01", "..", "</w>", "a</w>b",
           "µm", "日本", "12", "<|endoftext|>"]
    words = [f"{a}{b}{i}" for i in range(20) for a in VOCABULARY for b in ("", "É", ".")] + odd
    random.Random(3).shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)] + ["\n".join(odd)]
    cache, calls = wordcache.WordCache(os.path.join(os.environ["TOKENIZER_DIR"], name)), []
    whole, one = cache._whole, cache.whole(texts)
    cache._whole = lambda tokenizer, own: calls.extend(own) or whole(tokenizer, own)
    for _ in range(2):
        assert all(np.array_equal(got, want) for got, want in zip(cache.encode(pa.array(texts)), one, strict=True))
    assert len(calls) < len(words) / 20


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [0, 1, 300, 2**32 - 1])
def test_token_segment_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint32, endpoint=True)
    ids[::50] = 2**32 - 1  # outliers
    data = token_files.encode_segment(ids, np.array([7]), np.array([True]), np.array([n]))
    assert np.array_equal(token_files.decode_range(data), ids)
    assert np.array_equal(token_files.decode_range(data, n // 3, n // 2), ids[n // 3 : n // 2])


def test_token_files_and_packing(spark, docs, texts, empty):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, token_files.TOKENIZER_FILE)
    rows = token_files.read_token_files(spark, token_files.write_token_files(docs, path)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *(3 * i for i in range(len(texts)))]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, path)).count() == 0
    pieces = packing.token_pieces(docs, os.path.join(folder, packing.TOKENIZER_FILE)).checkpoint()
    packed = packing.pack(pieces).collect()
    assert Counter((r.doc_id, r.piece, r.length) for r in packed) == Counter((r.doc_id, r.piece, r.length) for r in pieces.collect())
    own = defaultdict(list)
    for r in packed:
        own[r.sequence_id].append((r.offset, r.length))
    for places in own.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
        assert sum(places[-1]) <= packing.SEQUENCE
    assert packing.pack(pieces.limit(0)).count() == 0


def test_sequences_hold_all_tokens(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    twice = docs.union(docs)  # repeated rows keep their own tokens
    found = defaultdict(list)
    for r in packing.sequences(packing.pack(packing.token_pieces(twice, path))).collect():
        assert len(r.ids) == sum(m.length for m in r.members) <= packing.SEQUENCE
        for m in r.members:
            found[m.doc_id].append((m.start, r.ids[m.offset : m.offset + m.length]))
    whole = wordcache.WordCache(path).whole([*(t or "" for t in texts), "no id"])
    for key, ids in zip([*(3 * i for i in range(len(texts))), None], whole):
        parts = sorted(found[key])
        assert parts[::2] == parts[1::2]
        assert [x for _, own in parts[::2] for x in own] == [*ids, packing.END_ID]


def test_packing_leaves_full_sequences_in_their_task(spark, monkeypatch):
    # Made-up texts: most fit together in one task, and the rest is merged in later rounds.
    draw, moved = random.Random(11), []
    texts = [_prose(draw.randint(1, 30), i) for i in range(2000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3).checkpoint()

    def packed(rows, *more, pack_round=packing._pack_round):
        moved.append(rows.count())
        return pack_round(rows, *more)

    monkeypatch.setattr(packing, "_pack_round", packed)
    monkeypatch.setattr(packing, "TOGETHER", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    result = packing.pack_documents(frame, path, capacity=200, nearly_full=0)
    rows = result.collect()
    assert moved[0] == 2000 and len(moved) > 1 and sum(moved[1:]) < 100
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    whole = [[*ids, packing.END_ID] for ids in wordcache.WordCache(path).whole(texts)]
    assert sum(len(r.ids) for r in rows) == sum(map(len, whole))
    for r in rows:
        assert len(r.ids) <= 200 and r.ids == [x for m in r.members for x in whole[m.doc_id][m.start : m.start + m.length]]
        assert [m.offset for m in r.members] == [sum(m.length for m in r.members[:i]) for i in range(len(r.members))]
    assert len({r.sequence_id for r in rows}) == len(rows) <= sum(map(len, whole)) / 200 + 5


def test_fingerprints(docs, texts, empty):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_pairs(docs).collect()}
    order = sorted((i for i in rows if i is not None), reverse=True) + [None]
    known = {3 * i: t or "" for i, t in enumerate(texts)} | {None: "no id"}
    for i, following in zip(order, order[1:] + order[:1]):
        changed = fingerprints.edited(known[i], known[following])
        assert rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert rows[0].fingerprint == rows[3].fingerprint != rows[27].fingerprint
    assert fingerprints.fingerprint_pairs(empty).count() == 0


def test_sampler_estimates_generalised_jaccard():
    a, b = Counter(_prose(300, 7).split()), Counter(_prose(300, 8).split())
    either = set(a) | set(b)
    true = sum(min(a[w], b[w]) * len(w) for w in either) / sum(max(a[w], b[w]) * len(w) for w in either)
    prints = fingerprints.WeightedSampler(4096).signatures(pa.array([" ".join(x.elements()) for x in (a, b)]))
    assert fingerprints.likeness(prints[0], prints[1]) == pytest.approx(true, abs=0.05)


def test_long_texts_without_common_words_are_unlike():
    texts = [" ".join(f"{name}{i}" for i in range(20_000)) for name in ("left", "right")]
    prints = fingerprints.WeightedSampler(1024).signatures(pa.array(texts))
    assert fingerprints.likeness(prints[0], prints[1]) < 0.01


def test_merge_of_front_coded_runs():
    draw = random.Random(1)
    for _ in range(100):
        runs = [
            sorted((bytes(draw.choices(b"ab", k=draw.randint(0, 9))), bytes([i])) for i in range(draw.randint(0, 12)))
            for _ in range(draw.randint(0, 9))
        ]
        merged = list(suffix_merge.merge_runs(map(suffix_merge.front_coded, runs)))
        assert [s for _, s, _ in merged] == sorted(s for run in runs for s, _ in run)
        assert all(n == suffix_merge.shared(a, b) for (_, a, _), (n, b, _) in zip(merged, merged[1:]))


def _without_repeats(known):
    counts = Counter(t[i : i + 200] for t in known for i in range(len(t) - 199))
    want = Counter()
    for t in known:
        gone = set().union(*(range(i, i + 200) for i in range(len(t) - 199) if counts[t[i : i + 200]] > 1))
        rest = bytes(c for i, c in enumerate(t) if i not in gone)
        want[len(t), len(gone), sum(i - 1 not in gone for i in gone), rest] += 1
    return want


def test_repeated_text(docs, texts, empty):
    want = _without_repeats([(t or "").encode() for t in texts] + [b"no id"])
    rows = repeated_text.without_repeats(docs).collect()
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, bytes(r["kept"])) for r in rows) == want
    assert repeated_text.without_repeats(empty).count() == 0


def test_passage_in_many_documents_is_dealt_out(spark, monkeypatch):
    draw, passage, held = random.Random(9), _prose(80, 30), []
    other = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    texts = [f"{other(150)}{passage[: draw.choice([90, 185, 195, 199, 200, 230])]}{other(150)}" for _ in range(120)]
    texts += [texts[0][:260] + other(90), "é" + texts[1][40:]]

    def merged(runs, ranges, merge=repeated_text._merged):
        held.extend(e for r in runs.collect() for e in suffix_merge.read_run(bytes(r.run)))
        return merge(runs, ranges)

    monkeypatch.setattr(repeated_text, "TOGETHER", 10, raising=False)
    monkeypatch.setattr(repeated_text, "_merged", merged)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = repeated_text.without_repeats(docs).collect()
    want = _without_repeats([t.encode() for t in texts])
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, bytes(r["kept"])) for r in rows) == want
    assert max(Counter(string[:8] for _, string, _ in held).values(), default=0) <= 10


def test_lexicon_finds_misspellings_within_edits():
    lexicon = toxicity.Lexicon({"grumble": 2.0, "fie": 1.0, "curmudgeon": 3.0}, {"snar": 1.0})
    cases = {"grumble": ("grumble", 0), "grumbel": None, "grumbl": ("grumble", 1), "grummble": ("grumble", 1),
             "fi": None, "fie": ("fie", 0), "curmugeom": ("curmudgeon", 2), "snarling": ("snar", 0), "sna": None}
    assert {word: lexicon.find(word) for word in cases} == cases


def test_lexicon_finds_misspelled_stems():
    lexicon = toxicity.Lexicon({"grumblers": 2.0}, {"grumbl": 2.0, "snar": 1.0})
    cases = {"grumbling": ("grumbl", 0), "grunbling": ("grumbl*", 1), "gumbling": ("grumbl*", 1), "grunmling": None,
             "gumbllers": ("grumbl*", 1), "gunblers": ("grumblers", 2), "snraling": None, "grumblers": ("grumblers", 0)}
    assert {word: lexicon.find(word) for word in cases} == cases
    assert lexicon.weight("grumbl*", 1) == lexicon.weight("grumblers", 1) > 0
    strict = toxicity.Lexicon(lexicon.words, lexicon.stems, frozenset(["grumbl*"]))
    assert strict.find("grunbling") is None and strict.find("grunblers") == ("grumblers", 1)


def test_learned_families_are_found_misspelled(spark):
    # Made-up texts: words of one family mark the toxic ones.
    endings = ["ing", "ers", "ed", "y", "some", "ingly"]
    rows = [(f"{_prose(20, i)} grumbl{endings[i // 3 % 6]}" if i % 3 == 0 else _prose(21, i), int(i % 3 == 0)) for i in range(600)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.stems and lexicon.find("grumbling")
    assert lexicon.find("gtumblingly") and lexicon.find("gtumblious")


def test_quotation_counts_less_than_abuse():
    model = toxicity.ToxicityModel(toxicity.Lexicon({"grumble": 2.0}, {}), 0.0, 1.0)
    plain, quoted, none, null = model.evidence(pa.array(["you grumble again", 'he said "you grumble" to us', "fine", None]))
    assert plain > quoted > none == null == 0


def test_toxicity_on_held_out_labels(spark, sf_dir):
    scores = toxicity.toxicity_scores(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.93 * len(rows)
    assert not any(r.predicted for r in rows if not r.toxic)


def test_revisits(spark, empty):
    rows = [  # made-up captures
        ("a", "HTTP://Example.org:80#x", 1, 200, {"ETag": "1", "Content-Length": "5", "Age": "1"}, 5),
        ("b", "http://example.org/", 2, 304, {"etag": "W/1", "content-length": "0", "age": "9"}, 0),
        ("c", "http://example.org/", 3, 304, {"ETag": "2"}, 0),
        ("d", "http://example.org/", 4, 304, None, 0),
        ("e", "http://example.org/", 0, 304, {"ETag": "1"}, 0),
        ("f", None, 5, 304, {"ETag": "1"}, 0),
    ]
    kinds = "record_id string, url string, date int, status int, headers map<string, string>, body_length int"
    captures = spark.createDataFrame(rows, kinds)
    found = {r.record_id: r for r in revisits.resolve_revisits(captures, stretch=2).collect()}
    assert {k: r.outcome for k, r in found.items()} == {
        "b": "resolved", "c": "changed", "d": "unchecked", "e": "missing", "f": "missing"
    }
    assert found["b"].headers == {"etag": "W/1", "content-length": "5", "age": "9"} and found["b"].body_length == 5
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0
