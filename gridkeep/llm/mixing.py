"""Mixing sources to target weights, exact to the word where the document lengths allow it.

Each source has a target number of words.  A source takes all its documents as
many whole times as fit, and the budget that remains is a subset-sum problem
over document lengths: documents are counted by exact length, most of the
budget is spread evenly over the lengths, and bounded-knapsack dynamic
programming picks the counts that fill the rest.  Documents of a length are
then drawn in a seeded random order up to its count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.functions.ordinals import with_ordinal
from gridkeep.llm.common import WORD, read_documents, rows_of, staged, text_hash, text_or_empty, unused_name

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix as a share of all words, and the most that a source may be repeated.
SHARE, MOST_REPEATS = 1.5, 2
#: Words that the longest documents leave for the dynamic programme at first.  It gets more where that isn't enough.
FIRST_REST = 32_768


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """One row per source of ``sizes`` (source, size): source_no, source, source_size, target.

    Sources share ``share`` of all words by weight.  One whose share passes ``most_repeats`` times its size stops
    there, and what it leaves is shared again by weight among the others until none is above.  Every step is one
    aggregate over the sources, so any number of them is fine.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_ordinal(totals, [F.col("source").asc_nulls_last()], name="source_no")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = staged(
        numbered.select("source_no", "source", "source_size", weight.alias("weight")), "mix-sources"
    )
    cap = F.col("source_size") * most_repeats
    budget = float(sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, below = None, F.lit(False)
    while True:
        full, open_weight = sources.agg(
            F.sum(F.when(below, cap)), F.sum(F.when(~below, F.col("weight")))
        ).first()
        now = (budget - float(full or 0)) / open_weight if open_weight else level
        if now is None or now == level:
            break
        level, below = now, cap <= F.col("weight") * now
    target = F.least(cap, F.col("weight") * F.lit(level or 0.0)).cast("double")
    return sources.select("source_no", "source", "source_size", target.alias("target"))


def _filled(lengths: Sequence[int], counts: Sequence[int], kept: Sequence[int], budget: int) -> tuple[list[int], int]:
    """``kept`` with the documents that fill the rest of the budget best, and the words that stay free.

    Bounded knapsack: bit b of ``reached`` says that the documents so far can sum to b.  Counts are split in powers of 2.
    """
    taken, rest = list(kept), budget - sum(n * k for n, k in zip(lengths, kept))
    mask, reached, steps = (1 << rest + 1) - 1, 1, []
    for i in sorted((i for i, n in enumerate(lengths) if n > 0), key=lambda i: -lengths[i]):
        left, part = min(counts[i] - kept[i], rest // lengths[i]), 1
        while left > 0 and not reached >> rest & 1:
            part = min(part, left)
            steps.append((i, part, reached))
            reached |= reached << part * lengths[i] & mask
            left, part = left - part, part * 2
    at = reached.bit_length() - 1
    free = rest - at
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * lengths[i]
    return taken, free


def fill_budget(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come as near below ``budget`` as possible.

    An even share of every length is taken first and the rest is filled.  Should words stay free that a better choice
    might use, more and more of the even share is given back.  More than twice the longest length never has to be: of
    so many documents given back and others taken instead, some would have the same sum and could stay.
    """
    total = sum(n * k for n, k in zip(lengths, counts))
    if total <= budget:
        return list(counts)
    even = [k * budget // total for k in counts]
    near, rest = list(even), budget - sum(n * k for n, k in zip(lengths, even))
    for i in sorted((i for i, n in enumerate(lengths) if n > 0), key=lambda i: -lengths[i]):
        more = max(0, min(counts[i] - near[i], -(-(rest - FIRST_REST) // lengths[i]), rest // lengths[i]))
        near[i] += more
        rest -= more * lengths[i]
    taken, free = _filled(lengths, counts, near, budget)
    unit, back, most = math.gcd(*lengths), 0, 2 * max(lengths) + 1  # all sums are multiples of the unit
    kept = near
    while free >= unit and any(kept) and back < most:
        back = min(8 * back or 1, most)
        kept = [max(0, k - back) for k in even]
        taken, free = _filled(lengths, counts, kept, budget)
    return taken


def mix_counts(lengths: DataFrame) -> DataFrame:
    """Per source and length, how often every document is taken (``repeats``) and how many are taken once more.

    ``lengths`` has one row per source and length: source_no, source_size, target, size, n.  A source's group has at
    most as many rows as there are different document lengths.
    """

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        source_size, target = int(rows["source_size"].iloc[0]), round(float(rows["target"].iloc[0]))
        repeats = target // source_size if source_size else 0
        rows = rows.sort_values("size")
        once_more = fill_budget(rows["size"].tolist(), rows["n"].tolist(), target - repeats * source_size)
        return rows[["source_no", "size"]].assign(repeats=repeats, once_more=once_more)

    return lengths.groupBy("source_no").applyInPandas(
        solve, "source_no bigint, size bigint, repeats bigint, once_more bigint"
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """One row per document: doc_id, size, source, source_size, target, copies, taken (= copies * size).

    Sizes are words; null and empty texts have none and are never taken.  Sources are ranked by code point, null
    last.  Equal rows count one by one.  A source whose lengths cannot sum to its target stays just below it.
    Reruns with the same seed take the same documents.
    """
    sized = staged(docs.select("doc_id", text_hash().alias("text_hash"), "source", word_count().alias("size")), "mix-sizes")
    targets = staged(source_targets(sized, weights, share, most_repeats), "mix-targets")
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    counts = mix_counts(known.groupBy("source_no", "source_size", "target", "size").agg(F.count(F.lit(1)).alias("n")))
    # The copies of one text can be a third of all rows and have one length: ranks come from distributed ordinals.
    drawn = with_ordinal(
        known, [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("text_hash")], name="draw", group_cols=["source_no", "size"]
    )
    copies = F.when(F.col("size") > 0, F.col("repeats") + (F.col("draw") < F.col("once_more")).cast("bigint"))
    return (
        drawn.join(counts, ["source_no", "size"])
        .withColumn("copies", F.coalesce(copies, F.lit(0)).cast("bigint"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            "source",
            "text_hash",
        )
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns unchanged.  Rows repeated whole are taken alike."""
    copies = mix(docs, seed=seed).groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies")).where("copies > 0")
    copy = unused_name("copy", docs.columns)
    each = F.explode(F.array_repeat(F.lit(0), F.col("_chosen_copies").cast("int"))).alias(copy)
    return rows_of(docs, copies, "inner").select(*(docs[c] for c in docs.columns), each).drop(copy)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, and the target of its source."""
    return mix(read_documents(spark, tables_dir)).drop("text_hash")
