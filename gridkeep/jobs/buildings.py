"""Metered energy of the metering provider's buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridkeep.jobs.inventory import _BUILDINGS_SQL, ISO_DATE, PLAIN_NUMBER
from gridkeep.operators import buildings as bd
from gridkeep.operators import inventory as inv
from gridkeep.operators.entities import enrich_supplies as enrich
from gridkeep.plans.imports import import_entities
from gridkeep.session import scratch_path
from gridkeep.tables import read_table

NAMESPACE = "https://data.example-energy.test/"

_CURRENT_SQL = """
rec AS (SELECT * FROM site_records QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY imported_at DESC) = 1),
bld AS (SELECT * FROM rec WHERE kind = 'building'),
dev AS (SELECT s.id AS device, b.id AS building_id, b.name, b.id_entity, b.inventory_code, b.area
        FROM rec s JOIN bld b ON b.id = s.id_centres_consum WHERE s.kind = 'supply'),
cur AS (SELECT * FROM metering QUALIFY row_number() OVER (
          PARTITION BY device, frequency, datetime ORDER BY fetched_at DESC, run_id DESC, value DESC NULLS LAST) = 1)
"""

# Energy per building code and UTC day, on top of the statement above.
_DAILY_SQL = """,
per AS (SELECT device, datetime::DATE AS day,
               coalesce(sum(value) FILTER (WHERE frequency = 'hourly'), sum(value) FILTER (WHERE frequency = 'daily')) AS kwh
        FROM cur WHERE frequency IN ('hourly', 'daily') AND value IS NOT NULL GROUP BY ALL),
e AS (SELECT d.inventory_code AS code, per.day, sum(per.kwh) AS kwh FROM per JOIN dev d USING (device) GROUP BY ALL)
"""


def building_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metered energy per building with its owner, energy per floor area and installed solar power."""
    return bd.building_energy(read_table(spark, tables_dir, "metering"), read_table(spark, tables_dir, "site_records"))


BUILDING_ENERGY_SQL = (
    "WITH "
    + _CURRENT_SQL
    + """,
m AS (SELECT device, date_trunc('month', datetime)::DATE AS month, CASE frequency WHEN 'hourly' THEN 1 WHEN 'daily' THEN 2 ELSE 3 END AS f, value FROM cur),
finest AS (SELECT device, month, min(f) AS f FROM m GROUP BY ALL),
k AS (SELECT m.device, m.month, sum(m.value) AS kwh FROM m JOIN finest USING (device, month, f) GROUP BY ALL),
solar AS (SELECT id_centres_consum AS building_id, sum(peak_kw) AS solar_kw FROM rec WHERE kind = 'solar_plant' GROUP BY ALL)
SELECT d.building_id, k.month, d.name, e.name AS entity, count(*) AS devices, sum(k.kwh) AS kwh,
       CASE WHEN d.area > 0 THEN sum(k.kwh) / d.area END AS kwh_m2, s.solar_kw
FROM k JOIN dev d USING (device) LEFT JOIN (SELECT * FROM rec WHERE kind = 'entity') e ON e.id = d.id_entity
LEFT JOIN solar s ON s.building_id = d.building_id
GROUP BY d.building_id, k.month, d.name, e.name, d.area, s.solar_kw
"""
)


def measure_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily energy of a building in the year before and after each efficiency measure, against its declared saving."""
    measures = inv.typed_measures(read_table(spark, tables_dir, "workbook_rows"))
    return bd.measure_savings(measures, read_table(spark, tables_dir, "metering"), read_table(spark, tables_dir, "site_records"))


MEASURE_SAVINGS_SQL = (
    "WITH "
    + _CURRENT_SQL
    + _DAILY_SQL
    + f""",
m AS (SELECT file, sheet_row, cells[1] AS code, {PLAIN_NUMBER.format(c='cells[7]')} AS declared,
             {ISO_DATE.format(c='cells[8]')} AS s, {ISO_DATE.format(c='cells[9]')} AS t
      FROM workbook_rows WHERE contains(file, '/landing/measures/') AND sheet_row >= 2),
w AS (SELECT m.file, m.sheet_row, m.code, m.declared,
             count(e.day) FILTER (WHERE e.day BETWEEN s - 365 AND s - 1) AS before_days, avg(e.kwh) FILTER (WHERE e.day BETWEEN s - 365 AND s - 1) AS before_kwh,
             count(e.day) FILTER (WHERE e.day BETWEEN t + 1 AND t + 365) AS after_days, avg(e.kwh) FILTER (WHERE e.day BETWEEN t + 1 AND t + 365) AS after_kwh
      FROM m LEFT JOIN e ON e.code = m.code
      WHERE s IS NOT NULL AND t IS NOT NULL AND m.code IN (SELECT inventory_code FROM bld) GROUP BY ALL)
SELECT file, sheet_row, code AS building_CodeEns_GPG, declared, before_days, before_kwh, after_days, after_kwh,
       CASE WHEN before_kwh > 0 THEN 100 * (before_kwh - after_kwh) / before_kwh END AS saving
FROM w
"""
)


_SUPPLY_FIELDS = ["id_centres_consum", "username", "cups", "name"]
_BUILDING_FIELDS = ["id_entity", "name", "inventory_code", "area"]


def enrich_supplies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current metering supplies joined to their current buildings."""
    records = read_table(spark, tables_dir, "site_records")
    return enrich(bd.current_records(records, "supply", _SUPPLY_FIELDS), bd.current_records(records, "building", _BUILDING_FIELDS))


def entity_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the metering provider's entities, buildings, supplies and solar plants by id, and publish enriched supplies."""
    records = read_table(spark, tables_dir, "site_records")
    entities = {
        "entities": bd.current_records(records, "entity", ["name"]),
        "buildings": bd.current_records(records, "building", _BUILDING_FIELDS),
        "supplies": bd.current_records(records, "supply", _SUPPLY_FIELDS),
        "solar_plants": bd.current_records(records, "solar_plant", ["id_centres_consum", "peak_kw"]),
    }
    return import_entities(spark, entities, scratch_path(spark, "entity_import"), "entities-2023-12-20", NAMESPACE)


def building_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly energy per floor area of each inventoried building and its rank among buildings of the same use."""
    buildings = inv.building_inventory(inv.inventory_rows(read_table(spark, tables_dir, "workbook_rows")))
    return bd.building_benchmark(buildings, read_table(spark, tables_dir, "metering"), read_table(spark, tables_dir, "site_records"))


BUILDING_BENCHMARK_SQL = (
    "WITH "
    + _CURRENT_SQL
    + _DAILY_SQL
    + ", "
    + _BUILDINGS_SQL
    + """,
y AS (SELECT code, year(day)::INTEGER AS year, count(*) AS days, avg(kwh) AS kwh FROM e GROUP BY ALL),
b AS (SELECT Num_Ens_Inventari, Sup_const_total AS area, unnest(Tipus_us) AS use FROM buildings WHERE Sup_const_total > 0),
r AS (SELECT b.Num_Ens_Inventari, y.year, b.use, y.days, 365 * y.kwh / b.area AS kwh_m2
      FROM b JOIN y ON y.code = b.Num_Ens_Inventari WHERE b.use IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY year, use) AS peers, median(kwh_m2) OVER (PARTITION BY year, use) AS median_kwh_m2,
       rank() OVER (PARTITION BY year, use ORDER BY round(kwh_m2, 9) DESC) AS position
FROM r
"""
)


def meter_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly energy of each device by the metering provider and by the distributor, to find wrong or swapped meters."""
    return bd.meter_reconciliation(*(read_table(spark, tables_dir, t) for t in ("metering", "site_records", "consumption")))


METER_RECONCILIATION_SQL = (
    "WITH "
    + _CURRENT_SQL
    + """,
own AS (SELECT id AS device, cups FROM rec WHERE kind = 'supply' AND cups IS NOT NULL),
con AS (SELECT * FROM consumption QUALIFY row_number() OVER (
          PARTITION BY cups, data_type, datetime ORDER BY fetched_at DESC, run_id DESC, consumptionKWh DESC NULLS LAST) = 1),
full_hours AS (
  SELECT 'm' AS side, device AS id, datetime::DATE AS day, sum(value) AS kwh FROM cur
  WHERE frequency = 'hourly' AND value IS NOT NULL AND datetime = date_trunc('hour', datetime) GROUP BY ALL HAVING count(*) = 24
  UNION ALL
  SELECT 's', cups, datetime::DATE, sum(consumptionKWh) FROM con
  WHERE data_type = 'data_1h' AND consumptionKWh IS NOT NULL AND datetime = date_trunc('hour', datetime) GROUP BY ALL HAVING count(*) = 24),
others AS (
  SELECT 'm' AS side, device AS id, datetime::DATE AS day, value AS kwh FROM cur
  WHERE frequency = 'daily' AND value IS NOT NULL AND datetime = date_trunc('day', datetime)
  UNION ALL
  SELECT 's', cups, datetime::DATE, sum(consumptionKWh) FROM con
  WHERE data_type = 'data_15m' AND consumptionKWh IS NOT NULL AND epoch_us(datetime) % 900000000 = 0 GROUP BY ALL HAVING count(*) = 96),
whole AS (SELECT * FROM full_hours UNION ALL SELECT * FROM others ANTI JOIN full_hours USING (side, id, day)),
m AS (SELECT own.device, w.day, w.kwh FROM own JOIN whole w ON w.id = own.device AND w.side = 'm'),
s AS (SELECT own.device, w.day, w.kwh FROM own JOIN whole w ON w.id = own.cups AND w.side = 's'),
a AS (SELECT device, day, m.kwh AS m, s.kwh AS s FROM m FULL JOIN s USING (device, day)),
t AS (SELECT device, date_trunc('month', day)::DATE AS month, own.cups, count(m) AS metered_days, count(s) AS supplied_days,
             count(m + s) AS common_days, sum(m) FILTER (WHERE s IS NOT NULL) AS metered_kwh, sum(s) FILTER (WHERE m IS NOT NULL) AS supplied_kwh
      FROM a JOIN own USING (device) GROUP BY ALL)
SELECT *, CASE WHEN supplied_kwh > 0 THEN metered_kwh / supplied_kwh END AS ratio FROM t
"""
)
