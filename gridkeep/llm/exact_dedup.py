"""Exact deduplication that survives groups of any size.

Texts are equal when they are identical after all white space is deleted.  The
rows of one text can be a third of the corpus, so no stage gathers a text's
rows: each task first merges the copies that it holds (the map side of an
aggregation), copies are then merged within salted digest groups, and the
winners of the salts are merged for good.  The normalised text itself is a
grouping key of both merges, so equality never rests on a digest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.llm.common import WORD_BREAKS, read_documents, rows_of, staged, text_hash, text_or_empty, unused_name

#: Salted groups per text; a hot text's copies meet in as many tasks before their winners meet.
SALTS = 16
_ID = "decimal(20,0)"


def _power(exponent: int) -> Column:
    return F.lit(str(2**exponent)).cast(_ID)


def normalised_text(column: str = "text") -> Column:
    """The text without any white space; null counts as empty."""
    return F.translate(text_or_empty(column), WORD_BREAKS, "")


def _rank(n_chars: Column, doc_id: Column) -> Column:
    """One number that is larger for longer texts, then for smaller ids; rows without an id come last.

    A fixed-width number keeps the merges in hash aggregation; a struct would force sorts of whole texts.
    """
    behind = _power(63) - doc_id.cast(_ID)
    return n_chars.cast("decimal(10,0)") * _power(65) + F.coalesce(behind, F.lit(0).cast(_ID))


def _ranked_id(rank: Column) -> Column:
    behind = rank % _power(65)
    return F.when(behind > 0, (_power(63) - behind).cast("bigint"))


def exact_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most characters stays, then the smallest ``doc_id``.  Null texts are empty
    texts.  Rows without a ``doc_id`` lose to any other and have a null ``keep_id`` only among themselves.  Rows
    repeated with the same ``doc_id`` and text are all marked as kept; ``drop_copies`` leaves one of them.  An empty
    table gives an empty result; other columns of ``docs`` are ignored.
    """
    text = normalised_text()
    keyed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.char_length(text_or_empty()).alias("n_chars"),
        text.alias("content"),
        F.sha2(text, 256).alias("text_sha256"),
        F.xxhash64(text).alias("second_hash"),
        text_hash().alias("text_hash"),
    )
    salted = (
        keyed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "second_hash", "salt", "content")
        .agg(F.max(_rank(F.col("n_chars"), F.col("doc_id"))).alias("best"), F.count(F.lit(1)).alias("n"))
    )
    winners = (
        salted.groupBy("text_sha256", "second_hash", "content")
        .agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
        .select("text_sha256", "second_hash", _ranked_id(F.col("best")).alias("keep_id"), "group_size", "best")
    )
    rows = keyed.select("doc_id", "n_chars", "text_sha256", "second_hash", "text_hash")
    return rows.join(winners, ["text_sha256", "second_hash"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (_rank(F.col("n_chars"), F.col("doc_id")) == F.col("best")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    kept = staged(exact_groups(docs).where("kept").select("doc_id", "text_hash", "text_sha256"), "exact-kept")
    out = rows_of(docs, kept)
    if kept.groupBy("text_sha256").count().where("count > 1").head(1):  # rows repeated with their id
        content = unused_name("content", docs.columns)
        out = out.withColumn(content, normalised_text()).dropDuplicates([content]).drop(content)
    return out


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and how many copies there are."""
    return exact_groups(read_documents(spark, tables_dir)).drop("text_hash")


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n, translate(coalesce(text, ''), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13), '') AS t
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY t ORDER BY n DESC, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY t ORDER BY n DESC, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS kept,
       sha256(t) AS text_sha256
FROM d
"""
