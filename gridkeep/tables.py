"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridkeep.session import ensure_utc

SCHEMAS: dict[str, str] = {
    "supplies": "`cups` STRING, `distributorCode` STRING, `pointType` INT, `validDateFrom` STRING, "
    "`validDateTo` STRING, `nif` STRING, `address` STRING",
    "ledger": "`cups` STRING, `data_type` STRING, `chunk_key` STRING, `date_ini_block` DATE, "
    "`date_end_block` DATE, `values` INT, `total` INT, `retries` INT, `planned_run` BIGINT",
    "consumption": "`cups` STRING, `datetime` TIMESTAMP, `consumptionKWh` DOUBLE, `obtainMethod` STRING, "
    "`data_type` STRING, `run_id` STRING, `fetched_at` TIMESTAMP",
    "metering": "`device` STRING, `frequency` STRING, `datetime` TIMESTAMP, `value` DOUBLE, `run_id` STRING, "
    "`fetched_at` TIMESTAMP",
    "cursors": "`device` STRING, `frequency` STRING, `date_from` TIMESTAMP, `date_to` TIMESTAMP, "
    "`updated` TIMESTAMP, `error_log` STRING, `error_data` STRING",
    "weather": "`latitude` STRING, `longitude` STRING, `source` STRING, `ts` TIMESTAMP, "
    "`extra` MAP<STRING, STRING>, `run_id` STRING, `fetched_at` TIMESTAMP",
    "readings": "`row_key` STRING, `value` STRING, `type` STRING, `description` STRING, `object_id` INT",
    "poll_logs": "`building_id` STRING, `building_name` STRING, `date` TIMESTAMP, `successful` BOOLEAN, "
    "`devices_logs` ARRAY<STRUCT<`device_name`: STRING, `device_id`: INT, `device_type`: STRING, "
    "`successful`: BOOLEAN>>",
    "points": "`file` STRING, `row_no` INT, `building_id` STRING, `building_name` STRING, `source_kind` STRING, "
    "`name` STRING, `type` STRING, `object_id` STRING, `description` STRING, `standard_naming` STRING, "
    "`present_value` STRING",
    "gateways": "`publicId` STRING, `deviceId` STRING, `description` STRING, "
    "`activeVpnSession` STRUCT<`vpnAddress`: STRING>, "
    "`config` STRUCT<`routerLan`: STRUCT<`network`: STRING, `netMask`: STRING>>, "
    "`devices` ARRAY<STRUCT<`ipAddress`: STRING, `dataProtocol`: STRUCT<`publicId`: STRING>>>",
    "workbook_rows": "`file` STRING, `sheet_row` INT, `cells` ARRAY<STRING>",
    "graph_nodes": "`id` STRING, `label` STRING, `uri` STRING, `user_id` STRING, `username` STRING, "
    "`lat` STRING, `long` STRING, `links` ARRAY<STRUCT<`type`: STRING, `dst`: STRING>>",
    "poll_outcomes": "`visit_id` STRING, `point_no` INT, `building_id` STRING, `building_name` STRING, `date` TIMESTAMP, "
    "`device_name` STRING, `device_id` INT, `device_type` STRING, `successful` BOOLEAN, `value` STRING",
    "site_records": "`id` STRING, `kind` STRING, `id_centres_consum` STRING, `username` STRING, `cups` STRING, "
    "`id_entity` STRING, `name` STRING, `inventory_code` STRING, `area` DOUBLE, `peak_kw` DOUBLE, `error` STRING, "
    "`imported_at` TIMESTAMP",
    "max_power": "`cups` STRING, `datetime` TIMESTAMP, "
    + "".join(f"`datetime_period_{n}` TIMESTAMP, `maxPower_period_{n}` DOUBLE, " for n in range(1, 7))
    + "`fetched_at` TIMESTAMP",
    "certificates": "`num_cas` STRING, `cadastral_ref` STRING, `town` STRING, `use` STRING, `entry_date` DATE, "
    "`rating` STRING, `primary_energy` DOUBLE, `updated_at` TIMESTAMP",
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    ensure_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
