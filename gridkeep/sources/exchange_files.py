"""BACnet data-exchange files: UTF-16, ';'-separated, a preamble, then a header line.

Files are read whole with the ``binaryFile`` source (exchange files are
small, and many files spread over many tasks), decoded on the JVM and split
into lines without any Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.functions.text import lenient_int

EXCHANGE_PREAMBLE_LINES = 7


def read_exchange_files(
    spark: SparkSession, path: str, preamble_lines: int = EXCHANGE_PREAMBLE_LINES, encoding: str = "UTF-16", sep: str = ";"
) -> DataFrame:
    """Typed point rows (keyname, object type, object instance, description) per data line.

    ``line_no`` counts data lines from 0; empty fields read as NULL.
    """
    raw = spark.read.format("binaryFile").load(path)
    lines = raw.select(
        F.col("path").alias("file"), F.posexplode(F.split(F.decode("content", encoding), r"\r?\n")).alias("idx", "line")
    )
    data = lines.where((F.col("idx") > preamble_lines) & (F.col("line") != ""))
    fields = F.split(F.col("line"), sep, -1)

    def field(i: int):
        return F.nullif(F.get(fields, i), F.lit(""))

    return data.select(
        "file",
        (F.col("idx") - preamble_lines - 1).cast("int").alias("line_no"),
        field(0).alias("keyname"),
        lenient_int(field(1)).alias("object_type"),
        lenient_int(field(2)).alias("object_instance"),
        field(3).alias("description"),
    )
