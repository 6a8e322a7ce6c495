"""Point catalogs and gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.operators import catalog as cat
from gridkeep.operators import gateways as gw
from gridkeep.operators import store
from gridkeep.session import scratch_path
from gridkeep.tables import read_table

CATALOG_SCHEMA = (
    "`file` STRING, `row_no` INT, `building_id` STRING, `building_name` STRING, `name` STRING, "
    "`type` STRING, `object_id` INT, `description` STRING"
)

# SQL statement of point normalization, shared by the statements below.
_NORMALIZED_SQL = """
norm AS (
  SELECT *,
    CASE WHEN regexp_full_match(type, '\\s*\\d+\\s*') AND TRY_CAST(trim(type) AS INTEGER) IN (0,1,2,3,4,5,13,14,19)
         THEN (MAP {0:'analogInput',1:'analogOutput',2:'analogValue',3:'binaryInput',4:'binaryOutput',5:'binaryValue',
                    13:'multiStateInput',14:'multiStateOutput',19:'multiStateValue'})[TRY_CAST(trim(type) AS INTEGER)]
         WHEN contains(type, '-') THEN
           array_to_string(list_transform(string_split(type, '-'),
             lambda p, i: CASE WHEN i = 1 THEN p ELSE upper(substr(p, 1, 1)) || substr(p, 2) END), '')
         ELSE type END AS type_norm,
    CASE WHEN starts_with(trim(object_id), '(') THEN
           CASE WHEN regexp_full_match(trim(substr(coalesce(string_split(object_id, ',')[2], ''), 1,
                     greatest(len(coalesce(string_split(object_id, ',')[2], '')) - 1, 0))), '[+-]?\\d+')
                THEN TRY_CAST(trim(substr(string_split(object_id, ',')[2], 1, len(string_split(object_id, ',')[2]) - 1)) AS INTEGER) END
         WHEN regexp_full_match(object_id, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(object_id) AS INTEGER) END AS object_id_norm
  FROM points)
"""


def select_rename_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template point rows with catalog column names and their building tag, values untouched."""
    return cat.select_rename_tag(read_table(spark, tables_dir, "points"), "template")


SELECT_RENAME_TAG_SQL = """
SELECT file, row_no, name, type, object_id, description, building_id, building_name, 'template' AS source
FROM points WHERE source_kind = 'template'
"""


def decode_point_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-exchange points with a known numeric type code, with the type's name."""
    return cat.decode_point_types(read_table(spark, tables_dir, "points"))


DECODE_POINT_TYPES_SQL = """
SELECT file, row_no, code, (MAP {0:'analogInput',1:'analogOutput',2:'analogValue',3:'binaryInput',4:'binaryOutput',
  5:'binaryValue',13:'multiStateInput',14:'multiStateOutput',19:'multiStateValue'})[code] AS type_name
FROM (SELECT file, row_no, CASE WHEN regexp_full_match(type, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(type) AS INTEGER) END AS code
      FROM points WHERE source_kind = 'ede')
WHERE code IN (0,1,2,3,4,5,13,14,19)
"""


def normalize_point_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camel-case types and integer object ids of template and export points."""
    return cat.normalize_point_list(read_table(spark, tables_dir, "points"))


NORMALIZE_POINT_LIST_SQL = (
    "WITH "
    + _NORMALIZED_SQL.replace(
        "CASE WHEN regexp_full_match(type, '\\s*\\d+\\s*') AND TRY_CAST(trim(type) AS INTEGER) IN (0,1,2,3,4,5,13,14,19)",
        "CASE WHEN FALSE",
    )
    + " SELECT file, row_no, type_norm, object_id_norm FROM norm WHERE source_kind IN ('template', 'export')"
)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.point_catalog(read_table(spark, tables_dir, "points"))


def point_catalog_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the catalog as JSON documents to a fresh collection and return what was written."""
    path = scratch_path(spark, "point_catalog")
    store.append_documents(_catalog(spark, tables_dir), path)
    return spark.read.schema(CATALOG_SCHEMA).json(path)


_CATALOG_SQL = (
    "WITH "
    + _NORMALIZED_SQL
    + """, catalog AS (
  SELECT file, row_no, building_id, building_name, name, type_norm AS type, object_id_norm AS object_id, description
  FROM norm
  WHERE source_kind <> 'ede'
     OR (regexp_full_match(points_type, '\\s*[+-]?\\d+\\s*') AND TRY_CAST(trim(points_type) AS INTEGER) IN (0,1,2,3,4,5,13,14,19)))
"""
).replace("SELECT *,", "SELECT *, type AS points_type,", 1)

POINT_CATALOG_IMPORT_SQL = _CATALOG_SQL + " SELECT * FROM catalog"


def filter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog points whose name mentions 'temp' (any case), without file and device objects."""
    return cat.filter_points(_catalog(spark, tables_dir))


FILTER_POINTS_SQL = (
    _CATALOG_SQL
    + " SELECT file, row_no, building_id, name, type FROM catalog"
    + " WHERE (type IS NULL OR type NOT IN ('file', 'device')) AND regexp_matches(name, '(?i)temp')"
)


def match_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared template points paired with discovered export points by building, type and object id."""
    return cat.match_catalogs(read_table(spark, tables_dir, "points"))


MATCH_CATALOGS_SQL = (
    "WITH "
    + _NORMALIZED_SQL
    + """
SELECT d.building_id, d.type_norm AS type, d.object_id_norm AS object_id, d.file AS declared_file, d.row_no AS declared_row,
       d.name AS declared_name, x.file AS discovered_file, x.row_no AS discovered_row, x.name AS discovered_name,
       x.present_value
FROM norm d JOIN norm x
  ON d.building_id IS NOT DISTINCT FROM x.building_id AND d.type_norm IS NOT DISTINCT FROM x.type_norm
 AND d.object_id_norm IS NOT DISTINCT FROM x.object_id_norm
WHERE d.source_kind = 'template' AND x.source_kind = 'export'
"""
)


def unmatched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points that only one of the declared and discovered lists holds, exactly once."""
    return cat.unmatched_points(read_table(spark, tables_dir, "points"))


UNMATCHED_ROWS_SQL = (
    "WITH "
    + _NORMALIZED_SQL
    + """
SELECT building_id, type_norm AS type, object_id_norm AS object_id FROM norm
WHERE source_kind IN ('template', 'export') GROUP BY ALL HAVING count(*) = 1
"""
)


def append_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows appended once to an empty document collection, read back."""
    path = scratch_path(spark, "catalog_documents")
    store.append_documents(cat.catalog_documents(_catalog(spark, tables_dir)), path)
    return spark.read.schema("`file` STRING, `row_no` INT, `doc` STRING").json(path)


def flatten_gateways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One network row per gateway: VPN address, LAN, mask bits and first BACnet address."""
    return gw.flatten_gateways(read_table(spark, tables_dir, "gateways"))


_FLAT_SQL = """
flat AS (
  SELECT publicId, deviceId AS device_id, activeVpnSession.vpnAddress AS vpn_address,
         config.routerLan.network AS network, config.routerLan.netMask AS net_mask,
         CASE WHEN len(string_split(config.routerLan.netMask, '.')) = 4
               AND list_bool_and(list_transform(string_split(config.routerLan.netMask, '.'),
                     lambda p: regexp_full_match(p, '\\d{1,3}') AND TRY_CAST(p AS INTEGER) <= 255))
              THEN list_sum(list_transform(string_split(config.routerLan.netMask, '.'), lambda p: bit_count(TRY_CAST(p AS INTEGER))))::INTEGER
         END AS mask_bits,
         list_filter(devices, lambda d: d.dataProtocol.publicId = 'bacnet-ip')[1].ipAddress AS bacnet_ip,
         coalesce(len(devices) > 0, false) AS has_devices
  FROM gateways)
"""

FLATTEN_GATEWAYS_SQL = "WITH " + _FLAT_SQL + " SELECT * FROM flat"


def filter_pollable_gateways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateways with everything a polling visit needs."""
    return gw.filter_pollable_gateways(gw.flatten_gateways(read_table(spark, tables_dir, "gateways")))


_POLLABLE_SQL = (
    _FLAT_SQL
    + """, pollable AS (
  SELECT publicId, device_id, vpn_address, network, net_mask, mask_bits, bacnet_ip FROM flat
  WHERE has_devices AND device_id IS NOT NULL AND bacnet_ip IS NOT NULL AND network IS NOT NULL
    AND net_mask IS NOT NULL AND vpn_address IS NOT NULL)
"""
)

FILTER_POLLABLE_GATEWAYS_SQL = "WITH " + _POLLABLE_SQL + " SELECT * FROM pollable"


def _gateway_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    pollable = gw.filter_pollable_gateways(gw.flatten_gateways(read_table(spark, tables_dir, "gateways")))
    return gw.gateway_points(pollable, _catalog(spark, tables_dir))


def gateway_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair gateways with their building's points and export the polling work list per lane."""
    path = scratch_path(spark, "polling_work_list")
    _gateway_points(spark, tables_dir).write.partitionBy("lane").parquet(path)
    schema = (
        "`publicId` STRING, `building_id` STRING, `bacnet_ip` STRING, `vpn_address` STRING, `file` STRING, "
        "`row_no` INT, `name` STRING, `type` STRING, `object_id` INT, `lane` INT"
    )
    cols = ["lane", "publicId", "building_id", "bacnet_ip", "vpn_address", "file", "row_no", "name", "type", "object_id"]
    return spark.read.schema(schema).parquet(path).select(*cols)


GATEWAY_POINTS_SQL = (
    _CATALOG_SQL.replace("WITH ", "WITH " + _POLLABLE_SQL + ", ", 1)
    + """
SELECT (g.i % 5)::INTEGER AS lane, g.publicId, c.building_id, g.bacnet_ip, g.vpn_address, c.file, c.row_no, c.name,
       c.type, c.object_id
FROM (SELECT *, row_number() OVER (ORDER BY publicId) - 1 AS i FROM pollable) g
JOIN catalog c ON g.device_id = c.building_id
"""
)


def replace_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a gateway collection by a new snapshot keyed by ``_id`` (an empty one changes nothing)."""
    root = scratch_path(spark, "gateway_snapshot")
    gateways = read_table(spark, tables_dir, "gateways")
    store.replace_snapshot(gateways, root, "publicId")
    store.replace_snapshot(gateways.limit(0), root, "publicId")
    return store.read_current(spark, root).select("_id", "deviceId", "description")


REPLACE_SNAPSHOT_SQL = "SELECT publicId AS _id, deviceId, description FROM gateways"


def point_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed or polled point of a building with the files that list it and how it answers."""
    return cat.point_audit(read_table(spark, tables_dir, "points"), read_table(spark, tables_dir, "poll_outcomes"))


POINT_AUDIT_SQL = (
    _CATALOG_SQL
    + """,
kinds AS (SELECT DISTINCT file, row_no, source_kind FROM points),
polls AS (SELECT * FROM poll_outcomes WHERE point_no >= 0 QUALIFY row_number() OVER (PARTITION BY visit_id, point_no) = 1),
both_sides AS (
  SELECT building_id, type, object_id, name, source_kind, NULL::TIMESTAMPTZ AS date, NULL AS visit_id, NULL::INTEGER AS point_no,
         NULL::BOOLEAN AS successful, NULL AS value FROM catalog JOIN kinds USING (file, row_no)
  UNION ALL
  SELECT building_id, device_type, device_id, device_name, NULL, date, visit_id, point_no, successful, value FROM polls)
SELECT building_id, type, object_id, min(name) AS name, coalesce(bool_or(source_kind = 'template'), false) AS in_template,
       coalesce(bool_or(source_kind = 'export'), false) AS in_export, coalesce(bool_or(source_kind = 'ede'), false) AS in_ede,
       count(visit_id) AS reads, count(*) FILTER (WHERE NOT successful) AS failed, max(date) FILTER (WHERE successful) AS last_answer,
       arg_max_null(value, (date, visit_id, point_no)) FILTER (WHERE successful) AS last_value
FROM both_sides WHERE type IS NULL OR type NOT IN ('file', 'device') GROUP BY ALL
"""
)
