"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then near duplicates; the rest is mixed
to source weights and packed.  Each stage takes the documents that the one
before kept; all but the last return the same columns.

Null and empty texts are scored like others and are copies of each other; the mix
never takes the one that stays.  Very long texts are read whole.  Rows repeated with
their id count as copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridkeep.llm.common import read_documents, staged
from gridkeep.llm.exact_dedup import drop_copies
from gridkeep.llm.mixing import mixed_documents
from gridkeep.llm.near_dedup import drop_near_duplicates
from gridkeep.llm.packing import TOKENIZER_FILE, pack_documents
from gridkeep.llm.toxicity import trained_model


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half; the model learns from the labels in ``sf_dir``, which must have some."""
    return docs.where(trained_model(spark, sf_dir).score() < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the longest, then the one with the smallest id, white space aside."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; those without words stay."""
    return drop_near_duplicates(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target takes it."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of the documents' token ids; the environment variable TOKENIZER_DIR names the tokenizers' folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, path)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_duplicates),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
