"""Organization graph and weather jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.operators import graph as gr
from gridkeep.operators import weather as wx
from gridkeep.operators.partitioned_store import read_store
from gridkeep.plans.collection import WEATHER_STORE_SCHEMA, StateFolders, refresh_temperatures, store_weather
from gridkeep.session import ensure_utc, scratch_path
from gridkeep.tables import read_table

NOW = dt.datetime(2023, 12, 20, tzinfo=dt.timezone.utc)


def _nodes(spark, tables_dir):
    return read_table(spark, tables_dir, "graph_nodes")


def _grid(spark, tables_dir):
    return gr.station_grid(gr.observed_stations(_nodes(spark, tables_dir)))


_EDGES_SQL = """
e AS (SELECT n.id AS src, l.type AS type, l.dst AS dst FROM graph_nodes n, unnest(n.links) t(l)
      WHERE l.dst IN (SELECT id FROM graph_nodes))
"""

_ROUND_SQL = "round(TRY_CAST({c} AS DECIMAL(38,18)), 3)::DECIMAL(7,3)"


def resolve_root_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level owning organization, user and namespace of each consumption account."""
    return gr.resolve_root_tenant(_nodes(spark, tables_dir))


RESOLVE_ROOT_TENANT_SQL = (
    "WITH RECURSIVE "
    + _EDGES_SQL
    + """,
orgs AS (SELECT id FROM graph_nodes WHERE label = 'Organization'),
srcs AS (SELECT id FROM graph_nodes WHERE label = 'ConsumptionSource'),
own AS (SELECT DISTINCT s AS source_id, o AS owner_id FROM (
          SELECT src AS o, dst AS s FROM e WHERE type = 'hasSource' UNION ALL SELECT dst, src FROM e WHERE type = 'hasSource')
        WHERE o IN (SELECT id FROM orgs) AND s IN (SELECT id FROM srcs)),
roots AS (SELECT id FROM orgs WHERE id NOT IN (SELECT dst FROM e WHERE type = 'hasSubOrganization')),
reach(origin, node) AS (
  SELECT r.id, e.dst FROM roots r JOIN e ON e.src = r.id
  UNION
  SELECT reach.origin, e.dst FROM reach JOIN e ON e.src = reach.node),
pairs AS (SELECT DISTINCT o.source_id, r.origin AS root_id FROM own o JOIN reach r ON r.node = o.owner_id)
SELECT p.source_id, s.username, p.root_id, r.user_id AS user, split_part(r.uri, '#', 1) || '#' AS namespace
FROM pairs p JOIN graph_nodes s ON s.id = p.source_id JOIN graph_nodes r ON r.id = p.root_id
"""
)


def observed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather stations that observe a building space."""
    return gr.observed_stations(_nodes(spark, tables_dir))


_OBSERVED_SQL = (
    _EDGES_SQL
    + """,
obs AS (SELECT id, lat, long FROM graph_nodes WHERE label = 'WeatherStation' AND id IN (
  SELECT a FROM (SELECT src AS a, dst AS b FROM e WHERE type = 'isObservedBy' UNION ALL SELECT dst, src FROM e WHERE type = 'isObservedBy')
  WHERE b IN (SELECT id FROM graph_nodes WHERE label = 'BuildingSpace')))
"""
)

OBSERVED_STATIONS_SQL = "WITH " + _OBSERVED_SQL + " SELECT * FROM obs"


def station_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct three-decimal positions of observed stations, the weather work list."""
    return _grid(spark, tables_dir)


_GRID_SQL = (
    _OBSERVED_SQL
    + f""",
grid AS (SELECT DISTINCT {_ROUND_SQL.format(c='lat')} AS latitude, {_ROUND_SQL.format(c='long')} AS longitude FROM obs
         WHERE {_ROUND_SQL.format(c='lat')} IS NOT NULL AND {_ROUND_SQL.format(c='long')} IS NOT NULL)
"""
)

STATION_GRID_SQL = "WITH " + _GRID_SQL + " SELECT latitude::VARCHAR || '~' || longitude::VARCHAR AS station_id, latitude, longitude FROM grid"


def export_work_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the position list as a headerless tab-separated text folder and read it back."""
    path = scratch_path(spark, "weather_work_list")
    gr.work_list_lines(_grid(spark, tables_dir)).write.text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


EXPORT_WORK_LIST_SQL = "WITH " + _GRID_SQL + " SELECT latitude::VARCHAR || chr(9) || longitude::VARCHAR AS line FROM grid"

_WEATHER_ID_SQL = f"""
wid AS (SELECT *, {_ROUND_SQL.format(c='latitude')}::VARCHAR || '~' || {_ROUND_SQL.format(c='longitude')}::VARCHAR AS station_id FROM weather)
"""


def weather_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current value of each weather variable per position and hour, stored under station_id~epoch."""
    ensure_utc(spark)
    root = scratch_path(spark, "weather_store")
    store_weather(read_table(spark, tables_dir, "weather"), root)
    return read_store(spark, root, WEATHER_STORE_SCHEMA, ["month"]).select("station_id", "ts", "variable", "value")


WEATHER_STORE_SQL = (
    "WITH "
    + _WEATHER_ID_SQL
    + """
SELECT station_id, ts, k AS variable, arg_max_null(v, (fetched_at, run_id)) AS value
FROM (SELECT station_id, ts, fetched_at, run_id, unnest(map_keys(extra)) AS k, unnest(map_values(extra)) AS v FROM wid)
GROUP BY ALL
"""
)


def upsert_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows per position and hour where each variable keeps its latest written value."""
    ensure_utc(spark)
    return wx.upsert_weather_rows(read_table(spark, tables_dir, "weather"))


UPSERT_KEYED_SQL = (
    "WITH "
    + _WEATHER_ID_SQL
    + """
SELECT station_id || '~' || epoch(ts)::BIGINT::VARCHAR AS row_key, station_id, ts,
  arg_max_null(extra['temperature'], (fetched_at, run_id)) FILTER (WHERE map_contains(extra, 'temperature')) AS temperature,
  arg_max_null(extra['humidity'], (fetched_at, run_id)) FILTER (WHERE map_contains(extra, 'humidity')) AS humidity,
  arg_max_null(extra['pressure'], (fetched_at, run_id)) FILTER (WHERE map_contains(extra, 'pressure')) AS pressure,
  arg_max_null(extra['windSpeed'], (fetched_at, run_id)) FILTER (WHERE map_contains(extra, 'windSpeed')) AS windSpeed
FROM wid GROUP BY station_id, ts
"""
)


def weather_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours missing from each weather position's observations, as runs of consecutive hours."""
    ensure_utc(spark)
    return wx.weather_gaps(read_table(spark, tables_dir, "weather"))


WEATHER_GAPS_SQL = (
    "WITH "
    + _WEATHER_ID_SQL
    + """,
h AS (SELECT DISTINCT station_id, epoch(date_trunc('hour', ts))::BIGINT AS t FROM wid WHERE station_id IS NOT NULL),
o AS (SELECT station_id, t, lead(t) OVER (PARTITION BY station_id ORDER BY t) AS t_next FROM h)
SELECT station_id, make_timestamp((t + 3600) * 1000000) AS gap_start, make_timestamp((t_next - 3600) * 1000000) AS gap_end,
       ((t_next - t) // 3600 - 1)::BIGINT AS missing_hours
FROM o WHERE t_next - t > 3600
"""
)


def space_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outdoor temperature per building space from the positions that observe it, read from the weather store."""
    folders = StateFolders(scratch_path(spark, "space_weather"))
    temperatures = refresh_temperatures(spark, read_table(spark, tables_dir, "weather"), folders)
    return gr.observing_positions(_nodes(spark, tables_dir)).join(temperatures, "station_id").select(
        "space_id", "station_id", "day", "hours", "mean_temperature", "min_temperature", "max_temperature"
    )


SPACE_WEATHER_SQL = (
    "WITH "
    + _EDGES_SQL
    + ", "
    + _WEATHER_ID_SQL
    + f""",
pos AS (SELECT id, {_ROUND_SQL.format(c='lat')}::VARCHAR || '~' || {_ROUND_SQL.format(c='long')}::VARCHAR AS station_id
        FROM graph_nodes WHERE label = 'WeatherStation'),
both_ways AS (SELECT src AS a, dst AS b FROM e WHERE type = 'isObservedBy' UNION SELECT dst, src FROM e WHERE type = 'isObservedBy'),
obs AS (SELECT DISTINCT o.a AS space_id, p.station_id FROM both_ways o JOIN pos p ON p.id = o.b
        WHERE p.station_id IS NOT NULL AND o.a IN (SELECT id FROM graph_nodes WHERE label = 'BuildingSpace')),
cells AS (SELECT station_id, ts, extra['temperature'] AS v FROM wid WHERE map_contains(extra, 'temperature')
          QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY fetched_at DESC, run_id DESC, v DESC NULLS LAST) = 1),
t AS (SELECT station_id, timezone('Europe/Madrid', ts)::DATE AS day, TRY_CAST(v AS DOUBLE) AS t FROM cells
      WHERE regexp_full_match(trim(v), '[+-]?(\\d+\\.?\\d*|\\.\\d+)'))
SELECT o.space_id, o.station_id, t.day, count(*) AS hours, avg(t) AS mean_temperature, min(t) AS min_temperature, max(t) AS max_temperature
FROM obs o JOIN t USING (station_id) GROUP BY ALL
"""
)
