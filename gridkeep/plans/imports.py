"""Static imports: keyed upserts with import versions, and publishing of enriched supplies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.operators import inventory as inv
from gridkeep.operators import store
from gridkeep.operators.entities import enrich_supplies
from gridkeep.operators.envelopes import pack_envelopes, publish_fanout


def upsert_by_key(spark: SparkSession, root: str, rows: DataFrame, key: str, version_col: str = "_version") -> DataFrame:
    """Store rows under ``key`` as a new version; a later import of a key replaces its row."""
    current = store.read_current(spark, root)
    merged = rows if current is None else current.unionByName(rows, allowMissingColumns=True)
    latest = store.latest_per_key(merged, [key], [version_col])
    store.write_version(latest, root)
    return store.read_current(spark, root)


def import_certificates(spark: SparkSession, pages: DataFrame, root: str, import_date: dt.date, first_version: int = 1) -> DataFrame:
    """Import certificates read page by page under ``num_cas`` and stamp the next import version.

    The pages are landed once (the API is read a single time per import).
    The version log keeps (version, rows, import_date) per import; the next
    version is the previous plus one, starting at ``first_version``.
    """
    log_root = f"{root}/versions"
    previous = store.read_current(spark, log_root)
    if previous is None:
        version = first_version
    else:
        version = int(previous.agg(F.max("version")).first()[0]) + 1
    landed_path = f"{root}/landed/version={version}/attempt={store.new_attempt()}"
    pages.write.parquet(landed_path)
    stamped = spark.read.parquet(landed_path).withColumn("_version", F.lit(version))
    stored = upsert_by_key(spark, f"{root}/certificates", stamped, "num_cas")
    imported = stored.where(F.col("_version") == version)
    entry = imported.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(version).alias("version"), "rows", F.lit(import_date).alias("import_date")
    )
    log = entry if previous is None else previous.unionByName(entry)
    store.write_version(log, log_root)
    return stored


def import_entities(spark: SparkSession, entities: dict[str, DataFrame], root: str, run_id: str, namespace: str,
                    topics=("metering.store", "metering.harmonize")) -> DataFrame:
    """Upsert each entity kind by id, then publish supplies joined to their buildings as envelopes."""
    for kind, rows in entities.items():
        number = (store.current_version(spark, f"{root}/{kind}") or 0) + 1
        upsert_by_key(spark, f"{root}/{kind}", rows.withColumn("_version", F.lit(number)), "id")
    enriched = enrich_supplies(entities["supplies"], entities["buildings"])
    env = pack_envelopes(
        enriched,
        [],
        ["dev_gem_id"],
        F.col("dev_gem_id"),
        {"namespace": F.lit(namespace), "collection_type": F.lit("supplies"), "source": F.lit("metering"),
         "run_id": F.lit(run_id)},
    )
    publish_fanout(env, topics, ["run_id"]).write.partitionBy("topic").parquet(f"{root}/topics/run={run_id}/attempt={store.new_attempt()}")
    return enriched


def import_inventory(spark: SparkSession, workbook_rows: DataFrame, root: str) -> DataFrame:
    """Store the buildings of landed inventory workbooks under their number; buildings of earlier imports stay."""
    buildings = inv.building_inventory(inv.inventory_rows(workbook_rows))
    current = store.read_current(spark, root)
    store.write_version(buildings if current is None else store.upsert_state(current, buildings, ["Num_Ens_Inventari"]), root)
    return store.read_current(spark, root)
