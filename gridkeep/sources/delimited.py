"""Delimited text with declared schemas: quoted CSV with a header, headerless TSV work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Stands for a quoted empty field while parsing, so it is not taken for NULL.
_EMPTY_MARK = "\u0001"


def read_quoted_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """CSV with every field quoted and quotes doubled; an empty unquoted field is NULL, "" stays empty."""
    raw = (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    fields = StructType.fromDDL(schema).fields
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in fields
        ]
    )


def read_work_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless tab-separated lines with positional fields."""
    return spark.read.schema(schema).option("sep", "\t").option("header", "false").option("quote", "\u0000").csv(path)


def write_work_list(df: DataFrame, columns: list[str], path: str) -> None:
    """Selected columns as headerless tab-separated lines (account or position ids, never secrets)."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.text(path)
