"""Ready-made jobs over a folder of landed Parquet tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs with declared schemas, applies the operators with the run's
parameters and returns the result lazily.  Jobs that must leave state behind
(stores, ledgers, cursors, topics) write it under a fresh folder of the
session's shared checkpoint folder and return what they committed.

Next to many jobs sits a ``*_SQL`` constant: the same result written as plain
SQL over views named like the tables, used by the test suite as an
independent statement of what the job returns.
"""
