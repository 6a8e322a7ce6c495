"""Paged APIs as a Python data source read in parallel.

An open-data API answers ``page(limit, offset)`` with rows until a page is
empty.  Partition *p* of *n* reads pages p, p+n, p+2n, ... until it meets an
empty page, so *n* tasks read the dataset concurrently and no page is read
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from gridkeep.session import ship_by_value


def paged_source_class(page: Callable[[int, int], list[dict]], schema: str, name: str = "paged") -> type:
    """A data source class bound to a page function ``page(limit, offset) -> list of row dicts``."""
    fields = [f.name for f in StructType.fromDDL(schema).fields]

    class PagedReader(DataSourceReader):
        def __init__(self, options):
            self.limit = int(options.get("limit", "1000"))
            self.lanes = int(options.get("lanes", "4"))

        def partitions(self):
            return [InputPartition(i) for i in range(self.lanes)]

        def read(self, partition):
            number = partition.value
            while True:
                rows = page(self.limit, number * self.limit)
                if not rows:
                    return
                for r in rows:
                    yield tuple(r.get(f) for f in fields)
                number += self.lanes

    class PagedSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema

        def reader(self, schema):
            return PagedReader(self.options)

    return PagedSource


def read_paged(spark: SparkSession, page: Callable[[int, int], list[dict]], schema: str, limit: int = 1000, lanes: int = 4,
               name: str = "paged") -> DataFrame:
    """All rows of a paged API, ``lanes`` pages in flight at a time."""
    ship_by_value(page, paged_source_class)
    spark.dataSource.register(paged_source_class(page, schema, name))
    return spark.read.format(name).option("limit", str(limit)).option("lanes", str(lanes)).load()
