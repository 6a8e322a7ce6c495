"""What the corpus operators share: reading tables, cutting lineage, and word hashes of text batches."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.session import ensure_checkpoint_dir, scratch_path

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, so that no later job computes it again."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_hash(column: Column | str = "text") -> Column:
    """Tells rows with the same ``doc_id`` apart by their texts."""
    return F.coalesce(F.xxhash64(column), F.lit(0))


def rows_of(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose id and text hash are in ``chosen`` (doc_id, text_hash); an inner join adds its columns."""
    chosen = chosen.select(*(F.col(c).alias(f"_chosen_{c}") for c in chosen.columns))
    same = docs["doc_id"].eqNullSafe(F.col("_chosen_doc_id")) & (text_hash(docs["text"]) == F.col("_chosen_text_hash"))
    return docs.join(chosen, same, how)


def unused_name(name: str, columns: Sequence[str]) -> str:
    """``name``, with underscores in front as long as it clashes with one of ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def crc32_text(column: Column) -> Column:
    """Unsigned CRC-32 of the text's UTF-8 bytes."""
    return F.crc32(F.encode(column, "UTF-8"))


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, dictionary coded, and where each text's words start (one more entry than texts).

    ``lower`` maps A-Z to a-z and leaves other letters alone.  Null texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.replace_substring_regex(texts, r"[\t-\r]", " ")
    pieces = pc.split_pattern(pc.ascii_lower(texts) if lower else texts, " ")
    flat = pieces.flatten()
    offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return flat.filter(full).dictionary_encode(), before[offsets]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the texts, and where each text's words start."""
    words, starts = split_words(texts, lower)
    own = np.array(words.dictionary.to_pylist(), dtype=object)
    hashes = pd.util.hash_array(own, categorize=False) if len(own) else np.zeros(0, np.uint64)
    return hashes[words.indices.to_numpy()], starts


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits well mixed (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, max_bytes: int = 4 << 20):
    """The batch in runs of rows of about ``max_bytes`` each, so that work on long texts stays within bounds.

    Rows are copied: some Arrow kernels misread arrays that begin inside a shared buffer.
    """
    rows = max(1, int(len(batch) * max_bytes / max(1, batch.nbytes)))
    for at in range(0, len(batch), rows):
        yield batch.take(pa.array(np.arange(at, min(at + rows, len(batch)))))
