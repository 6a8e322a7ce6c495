"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon is a trie of words, and of stems that whole families of words begin
with.  A word of a text runs through the Levenshtein automata of all terms at
once: a state is the set of (trie node, edits so far) that the letters can have
reached, built when first needed and then remembered, so that most words end
after a few letters.  Each hit is weighed by the words around it: inside
quotation marks or beside a verb of reporting it counts as quoted, not as
abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.llm.common import mixed, read_documents, slices, split_words, text_or_empty, word_hashes

#: Labelled documents that the lexicon and the classifier are fitted on, at most.
SAMPLE = 12_000
#: Lengths of stems, and how much more often than its commonest word a stem must occur to stand for a family.
STEMS, FAMILY = (4, 5, 6, 7, 8), 1.5
#: Terms from this length on may have one edit, from the second on two.  An edit takes this share of the weight.
ONE_EDIT, TWO_EDITS, PER_EDIT = 5, 9, 0.3
#: Words on either side that tell quotation from abuse, and what a hit counts with one sign of quotation and with both.
WINDOW, QUOTED = 6, (1.0, 0.4, 0.15)
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
#: Verbs of reporting in English, French, German and Spanish.
REPORTING = frozenset(
    "said says wrote writes called calls quote quoted dit disait écrit appelé cité sagte sagt schrieb nannte zitiert "
    "dijo dice escribió llamó cita".split()
)
_LETTERS = re.compile(r"[^\W\d_]+")
_STATES = 200_000
#: Passes that thin out near copies in the sample, each by the least hash of three words in a row.
_THINNING = 6


def _most_edits(term: str) -> int:
    return (len(term) >= ONE_EDIT) + (len(term) >= TWO_EDITS)


@dataclass
class Lexicon:
    """Terms with their weights, as a trie that is searched with edits."""

    words: dict[str, float]
    stems: dict[str, float]
    strict: frozenset[str] = frozenset()  # words, and stems with a star, that no misspelling stands for
    _nodes: list[dict[str, int]] = field(default_factory=lambda: [{}], repr=False)
    _ends: dict[int, str] = field(default_factory=dict, repr=False)
    _stems: dict[int, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        for term, ends in [*((w, self._ends) for w in self.words), *((s, self._stems) for s in self.stems)]:
            node = 0
            for letter in term:
                if letter not in self._nodes[node]:
                    self._nodes[node][letter] = len(self._nodes)
                    self._nodes.append({})
                node = self._nodes[node][letter]
            ends[node] = term
        self._forget()

    def _forget(self) -> None:
        self._start = self._closed({(0, 0)})
        self._moves: dict[tuple[frozenset, str], frozenset] = {}
        self._near: dict[frozenset, frozenset] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """The state with the nodes that letters missing from the text lead to."""
        todo = list(state)
        while todo:
            node, edits = todo.pop()
            if edits < 2:
                for child in self._nodes[node].values():
                    if (child, edits + 1) not in state:
                        state.add((child, edits + 1))
                        todo.append((child, edits + 1))
        return frozenset(state)

    def _move(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in state:
            if letter in self._nodes[node]:
                reached.add((self._nodes[node][letter], edits))
            if edits < 2:
                reached.add((node, edits + 1))
                reached.update((child, edits + 1) for child in self._nodes[node].values())
        return self._closed(reached)

    def _edited_stems(self, state: frozenset) -> frozenset:
        """(edits, stem with a star) for the stems that letters leading to ``state`` stand for with edits."""
        if state not in self._near:
            ends = ((edits, self._stems[n]) for n, edits in state if edits and n in self._stems)
            self._near[state] = frozenset((edits, f"{s}*") for edits, s in ends if edits <= _most_edits(s))
        return self._near[state]

    def matches(self, word: str) -> list[tuple[int, str]]:
        """(edits, term) for all terms that ``word`` may stand for, the best first; an edited stem ends in a star."""
        if len(self._moves) > _STATES:
            self._forget()
        state, node, stem, near = self._start, 0, None, set()
        for letter in word:
            node = self._nodes[node].get(letter, -1) if node >= 0 else -1
            stem = self._stems.get(node, stem)
            key = (state, letter)
            state = self._moves.get(key)
            if state is None:
                state = self._moves[key] = self._move(*key)
            if not state:
                break
            near |= self._edited_stems(state)
        near.update((edits, self._ends[n]) for n, edits in state if n in self._ends and edits <= _most_edits(self._ends[n]))
        found = sorted(x for x in near if not x[0] or x[1] not in self.strict)
        if stem and not (found and found[0][0] == 0):
            found.insert(0, (0, stem))
        return found

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` stands for and the edits between them, or None."""
        found = self.matches(word)
        return found[0][::-1] if found else None

    def weight(self, term: str, edits: int) -> float:
        return self.words.get(term, self.stems.get(term.rstrip("*"), 0.0)) * (1 - PER_EDIT * edits)


def _signs(words: list[str], at: int) -> int:
    """How many signs say that the word at ``at`` is quoted: quotation marks around it, a verb of reporting near it."""
    before, after = words[max(0, at - WINDOW) : at + 1], words[at : at + WINDOW + 1]
    opened = any(w[0] in OPENING for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for w in after)
    reported = any(x in REPORTING for w in before + after for x in _LETTERS.findall(w.lower()))
    return opened + reported


def hits(lexicon: Lexicon, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
    """(text, term, edits, signs of quotation) for each word of the texts that stands for a term."""
    words, starts = split_words(texts)
    names = words.dictionary.to_pylist()
    found = {}
    for i, name in enumerate(names):
        for letters in _LETTERS.findall(name.lower()):
            if hit := lexicon.find(letters):
                found.setdefault(i, []).append(hit)
    if not found:
        return
    codes = words.indices.to_numpy()
    for at in np.flatnonzero(np.isin(codes, list(found))).tolist():
        text = int(np.searchsorted(starts, at, side="right")) - 1
        low, high = max(int(starts[text]), at - WINDOW), min(int(starts[text + 1]), at + WINDOW + 1)
        signs = _signs([names[c] for c in codes[low:high]], at - low)
        for term, edits in found[int(codes[at])]:
            yield text, term, edits, signs


@dataclass
class ToxicityModel:
    """A lexicon and the logistic curve over a text's evidence, the logarithm of its weighted hits."""

    lexicon: Lexicon
    base: float
    slope: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros(len(texts))
        for text, term, edits, signs in hits(self.lexicon, texts):
            total[text] += self.lexicon.weight(term, edits) * QUOTED[signs]
        return np.log1p(total)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + self.slope * self.evidence(texts))))

    def score(self, column: Column | str = "text") -> Column:
        """The score, 0 to 1, of a text column.  Null and empty texts have no evidence."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            parts = [self.scores(part.column(0)) for part in slices(pa.record_batch([texts], ["text"]))]
            return pa.array(np.concatenate(parts) if parts else np.zeros(0))

        return toxicity(column)


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """``sample`` (text, toxic) with about one text of each group of near copies, whose words would pass for a pattern."""

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = word_hashes(batch.column(0), lower=True)
            runs = mixed(words[:-2] + 3 * words[1:-1] + 9 * words[2:])
            out = np.zeros((_THINNING, len(batch)), np.int64)
            for i, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
                own = runs[a : b - 2] if b - a > 2 else mixed(words[a:b])
                for k in range(_THINNING):
                    out[k, i] = (own * np.uint64(2 * k + 1) ^ np.uint64(k)).min().view(np.int64) if len(own) else 0
            yield pa.record_batch([*batch.columns, *map(pa.array, out)], ["text", "toxic", *keys])

    keys = [f"least_{k}" for k in range(_THINNING)]
    out = sample.select("text", "toxic").mapInArrow(least, f"text string, toxic int, {', '.join(f'{k} bigint' for k in keys)}")
    for key in keys:
        own = F.min(F.struct("toxic", F.xxhash64("text").alias("hash"), "text", *(k for k in keys if k != key)))
        out = out.groupBy(key).agg(own.alias("own")).select(key, "own.*").drop("hash")
    return out.select("text", "toxic")


def _entry_counts(sample: DataFrame) -> DataFrame:
    """Per word and stem of the sample (text, toxic): in how many documents, and in how many toxic ones, it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w for w in _LETTERS.findall((text or "").lower()) if 2 < len(w) <= 40}
                entries = words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) > n}
                seen.update(entries)
                if label:
                    toxic.update(entries)
        kept = list(seen)
        columns = [pa.array(kept, pa.string()), pa.array([seen[x] for x in kept], pa.int64())]
        columns.append(pa.array([toxic[x] for x in kept], pa.int64()))
        yield pa.record_batch(columns, ["entry", "n", "toxic"])

    parts = sample.select("text", "toxic").mapInArrow(count, "entry string, n bigint, toxic bigint")
    return parts.groupBy("entry").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Words and stems that occur in toxic documents more often than chance among so many entries explains."""
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == n:
        return Lexicon({}, {})
    share = toxic / n
    counts = _entry_counts(sample)
    rate = F.col("toxic") / F.col("n")
    clean = F.when(rate < 1, (F.col("n") - F.col("toxic")) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    gain = F.col("toxic") * F.log(rate / share) + clean
    # Of all entries seen this often, fewer than one reaches the limit by chance.
    limit = math.log(max(n, 2)) + 5
    strong = counts.where((F.col("toxic") >= 3) & (rate > (1 + share) / 2) & (gain > limit)).collect()
    odds = lambda r: math.log((r["toxic"] + 0.5) / (r["n"] - r["toxic"] + 0.5) * (1 - share) / share)
    words = {r["entry"]: r for r in strong if r["entry"][-1] != "*"}
    stems: dict[str, float] = {}
    # Longer stems and words of a family stay beside its shortest stem, with that one's weight: they allow misspellings.
    family = lambda term, r: next((stems[s] for s in stems if term.startswith(s)), odds(r))
    for r in sorted((r for r in strong if r["entry"][-1] == "*"), key=lambda r: len(r["entry"])):
        stem = r["entry"][:-1]
        commonest = max((w["toxic"] for x, w in words.items() if x.startswith(stem)), default=0)
        if r["toxic"] >= FAMILY * commonest:
            stems[stem] = family(stem, r)
    return Lexicon({w: family(w, r) for w, r in words.items()}, stems)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Base and slope of the logistic curve, by Newton's method with a slight pull towards 0."""
    x, at = np.column_stack([np.ones(len(evidence)), evidence]), np.array([-3.0, 3.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(2), x.T @ (toxic - p) - 0.02 * at)
        at = at + np.clip(step, -2, 2)
    return float(at[0]), float(max(at[1], 0.0))


def fit(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE) -> ToxicityModel:
    """Learns from the texts of at most ``sample_size`` rows of ``labels`` (doc_id, toxic), picked by a hash of the id.

    Rows without an id or a label are passed over, and equal texts count once.  Without labels of both kinds the
    lexicon is empty and every text gets the share of toxic labels as its score.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample_size)
    )
    sample = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = _without_near_copies(sample).checkpoint()
    lexicon = learn_lexicon(sample)

    def measure(lexicon: Lexicon) -> DataFrame:
        model = ToxicityModel(lexicon, 0.0, 1.0)

        def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    yield pa.record_batch([pa.array(model.evidence(part.column(0))), part.column(1)], ["x", "toxic"])

        return sample.select("text", "toxic").mapInArrow(own, "x double, toxic int")

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Terms that words of the texts come within an edit of, where they aren't terms themselves."""
        for batch in batches:
            for part in slices(batch):
                names = split_words(part.column(0))[0].dictionary.to_pylist()
                found = (lexicon.matches(w) for w in {w for name in names for w in _LETTERS.findall(name.lower())})
                near = {term for own in found if own and own[0][0] for _, term in own}
                yield pa.record_batch([pa.array(list(near), pa.string())], ["term"])

    # A term that clean documents come within an edit of by chance only counts when spelled right.
    near = sample.where("toxic = 0").select("text").mapInArrow(near_terms, "term string").distinct().collect()
    lexicon = Lexicon(lexicon.words, lexicon.stems, frozenset(r["term"] for r in near))
    rows = measure(lexicon).toPandas()
    if rows["toxic"].nunique() < 2:
        share = (rows["toxic"].sum() + 0.5) / (len(rows) + 1) if len(rows) else 0.0
        return ToxicityModel(lexicon, math.log(share / (1 - share)) if share else -10.0, 0.0)
    return ToxicityModel(lexicon, *_fit_curve(rows["x"].to_numpy(), rows["toxic"].to_numpy(dtype=float)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def trained_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """A model fitted on the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return fit(read_documents(spark, tables_dir), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was kept out of training."""
    score = trained_model(spark, tables_dir).score()
    scored = read_documents(spark, tables_dir).select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
