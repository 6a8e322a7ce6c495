"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document is the set of its runs of words.  MinHash samples serve twice: bands
of four find documents that may be alike, and all samples together are folded
into an odd sketch, a bitmap in which every sample flips one bit.  The number
of bits that differ between two sketches tells high similarities apart, so few
pairs are left to confirm on the full sets.

Equal sets are one node.  In a band's bucket, all are first compared with two of
its members, which joins large groups with two comparisons per member and band.
After that, only documents in different components that share one of their
rarest runs are compared, and only where that run is rare enough in both for
their sizes.  A document is left out altogether once more runs are its own alone
than a link allows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridkeep.llm.common import mixed, read_documents, rows_of, slices, staged, text_hash, word_hashes
from gridkeep.llm.components import components

#: Words in a run, and the least similarity of a link in percent.
RUN, SIMILAR = 5, 80
#: Bands of MinHash samples and samples in each: a link is missed by all bands with a chance of 3 in a million.
BANDS, ROWS = 24, 4
#: Samples and bits of the odd sketch.
SAMPLES, BITS = 192, 512
#: Sizes of sets are classed by their logarithm, in steps of about 3 percent.
SIZE_CLASSES = 32
_FACTORS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = [f"s{i}" for i in range(BITS // 64)]


def word_runs(texts: pa.Array, run: int = RUN) -> list[np.ndarray]:
    """The distinct runs of ``run`` words of each text, as sorted hashes; a shorter text is one run.  A-Z are a-z."""
    words, starts = word_hashes(texts, lower=True)
    hashes = mixed(words)
    for i in range(1, run):
        hashes = mixed(hashes[:-1] + words[i:]) if len(hashes) else hashes
    out = []
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        if b - a >= run:
            out.append(np.unique(hashes[a : b - run + 1]))
        elif b > a:
            own = mixed(words[a : a + 1])
            for word in words[a + 1 : b]:
                own = mixed(own + word)
            out.append(own + np.uint64(b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def set_key(runs: np.ndarray) -> bytes:
    return hashlib.blake2b(runs.tobytes(), digest_size=16).digest()


def minhash(runs: np.ndarray) -> np.ndarray:
    """The least value of the runs under each sample's permutation."""
    out, step = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64), 4096
    for at in range(0, len(runs), step):
        np.minimum(out, (runs[None, at : at + step] * _FACTORS[:, None]).min(axis=1), out=out)
    return out


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The samples folded into a parity bitmap of 64-bit words."""
    places = mixed(samples + np.arange(len(samples), dtype=np.uint64)) % np.uint64(BITS)
    odd = np.bincount(places.astype(np.int64), minlength=BITS) % 2 == 1
    return np.packbits(odd, bitorder="little").view(np.int64)


def most_bits(similar: int = SIMILAR) -> int:
    """Differing bits that sketches of linked documents stay under, but for a chance below one in a million."""
    share = 1 - similar / 100
    differing = SAMPLES * share + 5.5 * math.sqrt(SAMPLES * share * (1 - share))
    return round(BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * differing)) + math.sqrt(BITS))


def sketches(docs: DataFrame, run: int = RUN) -> DataFrame:
    """Per document: doc_id, text_hash, n_shingles, set_key (null without words), bands and the odd sketch's words s0, s1, ..."""
    names = ["doc_id", "text_hash", "n_shingles", "set_key", "bands", *_SKETCH]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = word_runs(part.column(2), run)
                samples = np.stack([minhash(x) for x in sets])
                bands = samples[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
                for i in range(ROWS):
                    keys = mixed(keys + bands[:, :, i])
                odd = np.stack([odd_sketch(x) for x in samples])
                columns = [
                    part.column(0),
                    part.column(1),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([set_key(x) if len(x) else None for x in sets], pa.binary()),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    *(pa.array(odd[:, i]) for i in range(len(_SKETCH))),
                ]
                yield pa.record_batch(columns, names)

    kinds = "doc_id bigint, text_hash bigint, n_shingles bigint, set_key binary, bands array<bigint>, "
    words = ", ".join(f"{s} bigint" for s in _SKETCH)
    rows = docs.select(F.col("doc_id").cast("bigint"), text_hash().alias("text_hash"), "text")
    return rows.mapInArrow(draw, kinds + words)


def _full_sets(docs: DataFrame, wanted: DataFrame, run: int) -> DataFrame:
    """node and runs (all of its set) for the nodes of ``wanted`` (doc_id, node, set_key)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets, keys = word_runs(part.column(2), run), part.column(1).to_pylist()
                own = [i for i, x in enumerate(sets) if set_key(x) == keys[i]]  # an id may have several texts
                runs = pa.array([sets[i].view(np.int64) for i in own], pa.list_(pa.int64()))
                yield pa.record_batch([part.column(0).take(pa.array(own, pa.int64())), runs], ["node", "runs"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"])).select("node", "set_key", "text")
    return rows.mapInArrow(read, "node bigint, runs array<bigint>").dropDuplicates(["node"])


def _alike(a: str, b: str, similar: int) -> Column:
    bits = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH), F.lit(0))
    return bits <= most_bits(similar)


def _pairs_across(apart: DataFrame, similar: int) -> DataFrame:
    """Pairs (a, b) of nodes in different components that may be linked, from ``apart`` (node, component, odd, runs).

    Two linked sets have a known number of runs in common, so the rarest run that they share comes early in both, when
    each lists its runs from rare to common.  How early depends on both sizes: a run's ``reach`` is the size of the
    largest set that can be linked through it.  Sets with many rare runs thus never meet through common ones.
    """
    runs = apart.select("node", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    ranked = runs.join(runs.groupBy("run").agg(F.count(F.lit(1)).alias("holders")), "run")
    rarest = Window.partitionBy("node").orderBy("holders", "run")
    following = F.col("n") - F.row_number().over(rarest) + 1
    reach = F.floor((100 + similar) * following / similar) - F.col("n")
    rare = ranked.withColumn("reach", reach).where((100 * F.col("reach") >= similar * F.col("n")) & (F.col("holders") > 1))
    size = F.floor(SIZE_CLASSES * F.log("n")).alias("size")
    placed = staged(rare.select("node", "run", "reach", "n", size).join(apart.drop("runs"), "node"), "rare-runs")

    sizes = placed.groupBy("run", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("run").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("parts")
    )
    placed = placed.join(largest.where("parts > 1"), "run")
    # Each holder of a run looks only at the sizes that it can reach and that reach it.
    others = placed.groupBy("run", F.col("size").alias("other")).agg(
        F.min("n").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.min("component").alias("least"),
        F.max("component").alias("most"),
    )
    foreign = (F.col("least") != F.col("component")) | (F.col("most") != F.col("component"))
    within = (F.col("smallest") <= F.col("reach")) & (F.col("n") <= F.col("farthest")) & foreign
    placed = staged(placed.join(others, "run").where(within).drop("smallest", "farthest", "least", "most"), "rare-sizes")
    # Members of a run's largest component are linked already; the others meet all that hold the run.
    left, right = placed.where("component != largest").alias("l"), placed.alias("r")
    across = (F.col("l.run") == F.col("r.run")) & (F.col("l.size") == F.col("r.other")) & (F.col("l.other") == F.col("r.size"))
    across &= F.col("l.component") != F.col("r.component")
    across &= (F.col("l.n") <= F.col("r.reach")) & (F.col("r.n") <= F.col("l.reach"))
    # Where neither is in the largest component, each would meet the other.
    across &= (F.col("r.component") == F.col("r.largest")) | (F.col("l.node") < F.col("r.node"))
    return (
        left.join(right, across & _alike("l.odd", "r.odd", similar))
        .select(F.greatest("l.node", "r.node").alias("a"), F.least("l.node", "r.node").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("runs").alias("runs_a"))
    second = sets.select(F.col("node").alias("b"), F.col("runs").alias("runs_b"))
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    either = F.size("runs_a") + F.size("runs_b") - both
    return pairs.join(first, "a").join(second, "b").where(100 * both >= similar * either).select("a", "b")


def near_groups(docs: DataFrame, run: int = RUN, similar: int = SIMILAR) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when they share ``similar`` percent of the runs that either has; ``component_id`` is the
    smallest ``doc_id`` that links lead to, and its document is kept.  Texts that are null, empty or without words are
    linked with nothing.  Rows with the same ``doc_id`` and different texts count as different documents.  Rows
    without an id are kept only where no linked row has one.  An empty table gives no rows.
    """
    drawn = staged(sketches(docs, run), "sketches")
    nodes = drawn.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", *_SKETCH))
    )
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = staged(buckets.join(shared, "band"), "buckets")

    wanted = nodes.join(members.select("node").distinct(), "node").select("doc_id", "node", "set_key")
    sets = staged(_full_sets(docs, wanted, run), "full-sets")
    alone = (
        sets.select("node", F.explode("runs").alias("run"))
        .groupBy("run")
        .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
        .where("n = 1")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    # Runs that no other document has bound the similarity to any of them.
    share = F.coalesce(F.col("alone"), F.lit(0)) / F.col("n_shingles")
    open_nodes = staged(
        nodes.join(sets.select("node"), "node")
        .join(alone, "node", "left")
        .where(100 * (F.col("n_shingles") - F.coalesce(F.col("alone"), F.lit(0))) >= similar * F.col("n_shingles"))
        .select("node", share.alias("share"), F.struct(*_SKETCH).alias("odd")),
        "open-nodes",
    )
    members = staged(members.join(open_nodes, "node"), "open-buckets")

    # One centre has the fewest runs of its own; the other is any member, so that a document meets others in each band.
    any_order = F.xxhash64("band", "node").alias("order")
    centres = members.groupBy("band").agg(
        F.min(F.struct("share", "node", "odd")).alias("first"), F.min(F.struct(any_order, "node", "odd")).alias("other")
    )
    both = F.array(*(F.struct(F.col(f"{c}.node"), F.col(f"{c}.odd")) for c in ("first", "other")))
    stars = (
        members.join(centres.select("band", F.explode(both).alias("centre")), "band")
        .where((F.col("node") != F.col("centre.node")) & _alike("odd", "centre.odd", similar))
        .select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
        .distinct()
    )
    links = staged(_confirmed(stars, sets, similar), "star-links")
    joined = staged(components(links), "star-components")

    # Links across components, where a band has members of several.
    placed = members.join(joined, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    apart = placed.join(split.where("least != most"), "band").select("node", "component").distinct()
    apart = staged(apart.join(sets, "node").join(open_nodes.select("node", "odd"), "node"), "apart")
    more = staged(_confirmed(_pairs_across(apart, similar), sets, similar), "more-links")
    linked = components(links.union(more)) if more.head(1) else joined

    groups = nodes.select("node", "set_key").join(linked, "node").select("set_key", "component")
    rows = drawn.select("doc_id", "text_hash", "n_shingles", "set_key").join(groups, "set_key", "left")
    # Unlinked sets are groups of their own, and so is each document without words.
    group = F.when(F.col("component").isNotNull(), F.col("component").cast("string").cast("binary")).otherwise(
        F.coalesce("set_key", F.concat(F.lit("none "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"))
    )
    rows = rows.select("doc_id", "text_hash", "n_shingles", group.alias("group"))
    least = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "group").select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "text_hash",
        F.when(F.col("n_shingles") > 0, F.col("group")).alias("group"),
    )


def drop_near_duplicates(docs: DataFrame, run: int = RUN, similar: int = SIMILAR) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged.

    The one with the smallest ``doc_id`` stays, also if others have the same or none.  Documents without words stay;
    rows repeated with their id and text count as one document.  An empty table gives an empty result.
    """
    groups = staged(near_groups(docs, run, similar).select("doc_id", "text_hash", "group"), "near-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    chosen = groups.where("group IS NOT NULL").groupBy("group").agg(first).select("first.doc_id", "first.text_hash")
    wordless = groups.where("group IS NULL").select("doc_id", "text_hash").distinct()
    kept = rows_of(docs, chosen.unionByName(wordless))
    repeated = groups.groupBy("doc_id", "text_hash").count().where("count > 1")
    return kept.dropDuplicates(["doc_id", "text"]) if repeated.head(1) else kept


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates by runs of four words, and whether it is the one that stays."""
    return near_groups(read_documents(spark, tables_dir), run=4).drop("text_hash", "group")
