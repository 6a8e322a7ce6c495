"""Consumption-provider jobs: validity, chunk planning, ledger state, stored readings and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridkeep.operators import consumption as cons
from gridkeep.operators import graph as gr
from gridkeep.operators import incremental as inc
from gridkeep.operators import signature
from gridkeep.operators import store
from gridkeep.operators import weather as wx
from gridkeep.session import ensure_utc, scratch_path
from gridkeep.sources import fetch
from gridkeep.tables import read_table

TODAY = dt.date(2023, 12, 20)
#: When monthly figures were last reported.
REPORTED_AT = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)
TOMORROW = TODAY + dt.timedelta(days=1)


def _pd(x: str) -> str:
    """SQL: yyyy/M/d text as a date or NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') THEN try_strptime({x}, '%Y/%m/%d')::DATE END)"


def _madrid_midnight(d: str) -> str:
    return f"epoch(timezone('Europe/Madrid', ({d})::TIMESTAMP))"


def _expected_sql(t: str, ini: str, end: str) -> str:
    s = f"({_madrid_midnight(end)} - {_madrid_midnight(ini)})"
    return (
        f"(CASE WHEN {t} = 'data_1h' THEN {s} / 3600 + 24 WHEN {t} = 'data_15m' THEN {s} / 900 + 96 END)::INTEGER"
    )


_VALIDITY_SQL = f"""
v AS (
  SELECT cups, min(ini) AS date_ini,
         CASE WHEN bool_and(fin) THEN max(end_) ELSE DATE '2023-12-21' END AS date_end, bool_and(fin) AS finished
  FROM (SELECT cups, {_pd('validDateFrom')} AS ini,
               coalesce({_pd('validDateTo')} <= DATE '2023-12-21', false) AS fin,
               CASE WHEN {_pd('validDateTo')} <= DATE '2023-12-21' THEN {_pd('validDateTo')} ELSE DATE '2023-12-21' END AS end_
        FROM supplies)
  GROUP BY cups)
"""

_PLAN_SQL = (
    _VALIDITY_SQL
    + """,
t AS (SELECT * FROM (VALUES ('data_1h', 2, 0), ('data_15m', 0, 15)) x(data_type, m, d)),
c AS (
  SELECT cups, data_type, m, d, finished, date_end, 0 AS seq, date_ini AS ini
  FROM v, t WHERE date_ini IS NOT NULL AND date_ini < date_end
  UNION ALL
  SELECT cups, data_type, m, d, finished, date_end, seq + 1,
         (CASE WHEN m > 0 THEN (ini + to_months(m))::DATE ELSE ini + d END) + 1
  FROM c WHERE (CASE WHEN m > 0 THEN (ini + to_months(m))::DATE ELSE ini + d END) + 1 < date_end),
plan AS (
  SELECT cups, data_type, seq::INTEGER AS seq, ini AS date_ini_block,
         CASE WHEN finished AND (CASE WHEN m > 0 THEN (ini + to_months(m))::DATE ELSE ini + d END) > date_end THEN date_end
              ELSE (CASE WHEN m > 0 THEN (ini + to_months(m))::DATE ELSE ini + d END) END AS date_end_block
  FROM c)
"""
)


def _supplies(spark, tables_dir):
    return read_table(spark, tables_dir, "supplies")


def _ledger(spark, tables_dir):
    return read_table(spark, tables_dir, "ledger")


def _consumption(spark, tables_dir):
    return read_table(spark, tables_dir, "consumption")


def supply_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection range and finished flag per supply, as of the run day."""
    return inc.supply_validity(_supplies(spark, tables_dir), TODAY)


SUPPLY_VALIDITY_SQL = "WITH " + _VALIDITY_SQL + " SELECT * FROM v"


def validate_supplies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate listings, set invalid rows aside in a quarantine table with their reason, plan only valid rows."""
    supplies = _supplies(spark, tables_dir)
    checked = inc.validate_supplies(supplies)
    root = scratch_path(spark, "supplies_validation")
    checked.where(~F.col("valid")).write.parquet(f"{root}/quarantine")
    inc.plan_chunks(inc.supply_validity(inc.valid_supplies(supplies), TODAY)).write.parquet(f"{root}/plan")
    return checked


VALIDATE_SUPPLIES_SQL = f"""
SELECT cups, nif, validDateFrom, validDateTo, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN {_pd('validDateFrom')} IS NULL THEN 'bad_valid_from'
                 WHEN NOT (validDateTo IS NULL OR validDateTo = '' OR {_pd('validDateTo')} IS NOT NULL) THEN 'bad_valid_to' END AS reason
  FROM supplies)
"""


def plan_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request chunks per supply for hourly, quarter-hourly and max-power data."""
    validity = inc.supply_validity(_supplies(spark, tables_dir), TODAY)
    return inc.plan_chunks(validity, ("data_1h", "data_15m", "max_power"))


PLAN_CHUNKS_SQL = (
    "WITH RECURSIVE "
    + _PLAN_SQL.replace("('data_1h', 2, 0), ('data_15m', 0, 15)", "('data_1h', 2, 0), ('data_15m', 0, 15), ('max_power', 6, 0)")
    + """
SELECT cups, data_type, seq, strftime(date_ini_block, '%Y-%m-%d') || '~' || strftime(date_end_block, '%Y-%m-%d') AS chunk_key,
       date_ini_block, date_end_block FROM plan
"""
)


def expected_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings a complete ledger chunk should hold, next to the recorded total."""
    return inc.expected_counts(_ledger(spark, tables_dir))


EXPECTED_COUNTS_SQL = f"""
SELECT cups, data_type, chunk_key, {_expected_sql('data_type', 'date_ini_block', 'date_end_block')} AS expected, total AS stored_total
FROM ledger
"""


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    validity = inc.supply_validity(_supplies(spark, tables_dir), TODAY)
    return inc.merge_ledger(_ledger(spark, tables_dir), inc.plan_chunks(validity, inc.READING_TYPES))


def merge_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with this run's newly planned chunks added; known chunks unchanged."""
    return _merged(spark, tables_dir).select(
        "cups", "data_type", "chunk_key", "date_ini_block", "date_end_block", "values", "total", "retries", "is_new"
    )


_MERGED_SQL = (
    _PLAN_SQL
    + f""",
planned AS (SELECT cups, data_type, seq, strftime(date_ini_block, '%Y-%m-%d') || '~' || strftime(date_end_block, '%Y-%m-%d') AS chunk_key,
       date_ini_block, date_end_block FROM plan),
lastrun AS (SELECT cups, max(planned_run) AS last_run FROM ledger GROUP BY cups),
merged AS (
  SELECT cups, data_type, chunk_key, date_ini_block, date_end_block, "values", total, retries, planned_run, false AS is_new FROM ledger
  UNION ALL
  SELECT p.cups, p.data_type, p.chunk_key, p.date_ini_block, p.date_end_block, 0, {_expected_sql('p.data_type', 'p.date_ini_block', 'p.date_end_block')},
         6, coalesce(l.last_run, -1) + 1 + p.seq, true
  FROM planned p LEFT JOIN lastrun l ON l.cups = p.cups
  WHERE NOT EXISTS (SELECT 1 FROM ledger x WHERE x.cups = p.cups AND x.data_type = p.data_type AND x.chunk_key = p.chunk_key))
"""
)

MERGE_LEDGER_SQL = (
    "WITH RECURSIVE "
    + _MERGED_SQL
    + ' SELECT cups, data_type, chunk_key, date_ini_block, date_end_block, "values", total, retries, is_new FROM merged'
)


def select_last_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supply and type, the newest chunk if it spans tomorrow (what a 'last' run refreshes)."""
    return inc.select_last_chunks(_ledger(spark, tables_dir), TOMORROW).select(
        "cups", "data_type", "chunk_key", "date_ini_block", "date_end_block"
    )


SELECT_LAST_CHUNKS_SQL = """
SELECT cups, data_type, chunk_key, date_ini_block, date_end_block FROM (
  SELECT *, row_number() OVER (PARTITION BY cups, data_type ORDER BY planned_run DESC, date_ini_block DESC) AS r FROM ledger)
WHERE r = 1 AND date_ini_block <= DATE '2023-12-21' AND DATE '2023-12-21' <= date_end_block
"""


def select_repair_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete chunks with repair attempts left (what a 'repair' run refetches)."""
    return inc.select_repair_chunks(_ledger(spark, tables_dir)).select(
        "cups", "data_type", "chunk_key", "values", "total", "retries"
    )


SELECT_REPAIR_CHUNKS_SQL = 'SELECT cups, data_type, chunk_key, "values", total, retries FROM ledger WHERE "values" < total AND retries > 0'

_LANDED_SQL = """
landed AS (
  SELECT k.cups, k.data_type, k.chunk_key, count(DISTINCT c.datetime) AS landed
  FROM chunks k LEFT JOIN consumption c
    ON c.cups = k.cups AND c.data_type = k.data_type
   AND CAST(timezone('Europe/Madrid', c.datetime) AS DATE) BETWEEN k.date_ini_block AND k.date_end_block
  GROUP BY ALL)
"""


def apply_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair chunks with the readings received now and one retry spent."""
    picked = inc.select_repair_chunks(_ledger(spark, tables_dir))
    return inc.apply_fetch_outcomes(picked, _consumption(spark, tables_dir)).select(
        "cups", "data_type", "chunk_key", "values", "total", "retries"
    )


APPLY_FETCH_OUTCOMES_SQL = (
    'WITH chunks AS (SELECT * FROM ledger WHERE "values" < total AND retries > 0), '
    + _LANDED_SQL
    + """
SELECT k.cups, k.data_type, k.chunk_key, l.landed::INTEGER AS "values", k.total, k.retries - 1 AS retries
FROM chunks k JOIN landed l USING (cups, data_type, chunk_key)
"""
)


def chunk_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed against expected readings per ledger chunk, to see what still needs fetching."""
    return inc.chunk_coverage(_ledger(spark, tables_dir), _consumption(spark, tables_dir))


CHUNK_COVERAGE_SQL = (
    "WITH chunks AS (SELECT * FROM ledger), "
    + _LANDED_SQL
    + f""",
e AS (SELECT cups, data_type, chunk_key, {_expected_sql('data_type', 'date_ini_block', 'date_end_block')} AS expected FROM ledger)
SELECT cups, data_type, chunk_key, expected, landed::BIGINT AS landed, greatest(expected - landed, 0)::BIGINT AS missing,
       landed >= expected AS complete
FROM e JOIN landed USING (cups, data_type, chunk_key)
"""
)


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider request rows for the chunks to repair."""
    return inc.build_requests(inc.select_repair_chunks(_ledger(spark, tables_dir)), _supplies(spark, tables_dir))


BUILD_REQUESTS_SQL = """
SELECT k.cups, k.data_type, k.chunk_key, s.distributorCode AS distributor_code, k.date_ini_block AS start_date,
       k.date_end_block AS end_date, CASE k.data_type WHEN 'data_1h' THEN '0' WHEN 'data_15m' THEN '1' END AS measurement_type,
       s.pointType::VARCHAR AS point_type
FROM (SELECT * FROM ledger WHERE "values" < total AND retries > 0) k
JOIN (SELECT cups, arg_min(distributorCode, nif) AS distributorCode, arg_min(pointType, nif) AS pointType FROM supplies GROUP BY cups) s
  ON s.cups = k.cups
"""


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work batches of four supplies per account (the first holds one), bounding provider load."""
    return inc.assign_batches(_supplies(spark, tables_dir))


ASSIGN_BATCHES_SQL = """
SELECT nif, cups, i::INTEGER AS i, ceil(i / 4)::INTEGER AS batch, nif || '~' || ceil(i / 4)::INTEGER::VARCHAR AS batch_key
FROM (SELECT nif, cups, row_number() OVER (PARTITION BY nif ORDER BY cups) - 1 AS i FROM (SELECT DISTINCT nif, cups FROM supplies))
"""


def latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest ledger state per supply and type, or a blank default."""
    return inc.latest_state(_supplies(spark, tables_dir), _ledger(spark, tables_dir))


LATEST_STATE_SQL = """
WITH keys AS (SELECT DISTINCT cups, t.data_type FROM supplies, (VALUES ('data_1h'), ('data_15m')) t(data_type)),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cups, data_type ORDER BY planned_run DESC, date_ini_block DESC) AS r
           FROM ledger) WHERE r = 1)
SELECT k.cups, k.data_type, n.chunk_key IS NOT NULL AS has_state, n.chunk_key, n.date_ini_block, n.date_end_block, n."values",
       n.total, n.retries, n.planned_run
FROM keys k LEFT JOIN newest n USING (cups, data_type)
"""

# Stored readings -----------------------------------------------------------

_STORED_SQL = """
stored AS (
  SELECT cups, datetime, arg_max_null(consumptionKWh, (fetched_at, run_id)) AS consumptionKWh,
         arg_max_null(obtainMethod, (fetched_at, run_id)) AS obtainMethod, arg_max_null(data_type, (fetched_at, run_id)) AS data_type
  FROM consumption GROUP BY cups, datetime)
"""


def consumption_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store landed readings under cups~epoch, partitioned by data type and month; a repeated import changes nothing."""
    from gridkeep.operators.partitioned_store import read_store
    from gridkeep.plans.collection import CONSUMPTION_STORE_SCHEMA, store_consumption

    ensure_utc(spark)
    root = scratch_path(spark, "consumption_store")
    landed = _consumption(spark, tables_dir)
    store_consumption(landed, root)
    store_consumption(read_store(spark, root, CONSUMPTION_STORE_SCHEMA, ["data_type", "month"]).drop("month"), root)
    stored = read_store(spark, root, CONSUMPTION_STORE_SCHEMA, ["data_type", "month"])
    return stored.withColumn("timestamp", F.unix_seconds("datetime")).select(*cons.STORED_COLUMNS)


CONSUMPTION_STORE_SQL = (
    "WITH "
    + _STORED_SQL
    + """
SELECT cups || '~' || epoch(datetime)::BIGINT::VARCHAR AS row_key, cups, epoch(datetime)::BIGINT AS timestamp, datetime,
       consumptionKWh, obtainMethod, data_type FROM stored
"""
)


def _stored(spark, tables_dir):
    ensure_utc(spark)
    return cons.stored_readings(_consumption(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing stretches of each supply's stored series between its first and last reading."""
    return cons.series_gaps(_stored(spark, tables_dir))


SERIES_GAPS_SQL = (
    "WITH "
    + _STORED_SQL
    + """,
t AS (SELECT cups, data_type, epoch(datetime)::BIGINT AS t, CASE WHEN data_type = 'data_15m' THEN 900 ELSE 3600 END AS step FROM stored),
s AS (SELECT cups, data_type, step, min(t) AS start, max(t) AS stop FROM t GROUP BY ALL),
missing AS (SELECT cups, data_type, step, slot FROM (SELECT *, unnest(range(start, stop + 1, step)) AS slot FROM s)
            ANTI JOIN (SELECT cups, data_type, t AS slot FROM t) USING (cups, data_type, slot)),
r AS (SELECT *, slot // step - row_number() OVER (PARTITION BY cups, data_type ORDER BY slot) AS run FROM missing)
SELECT cups, data_type, make_timestamp(min(slot) * 1000000) AS gap_start, make_timestamp(max(slot) * 1000000) AS gap_end, count(*) AS missing_slots
FROM r GROUP BY cups, data_type, run
"""
)


def reading_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings fetched more than once with a changed value, first and latest value."""
    return cons.reading_corrections(_consumption(spark, tables_dir))


READING_CORRECTIONS_SQL = """
SELECT cups, datetime, count(*)::BIGINT AS fetches, arg_min_null(consumptionKWh, (fetched_at, run_id)) AS first_value,
       arg_max_null(consumptionKWh, (fetched_at, run_id)) AS latest_value
FROM consumption GROUP BY cups, datetime
HAVING count(*) >= 2 AND (min(consumptionKWh) <> max(consumptionKWh)
       OR (count(consumptionKWh) > 0 AND count(consumptionKWh) < count(*)))
"""


def daily_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy, readings and estimated readings per supply and Madrid day."""
    return cons.daily_consumption(_stored(spark, tables_dir))


DAILY_CONSUMPTION_SQL = (
    "WITH "
    + _STORED_SQL
    + """
SELECT cups, data_type, CAST(timezone('Europe/Madrid', datetime) AS DATE) AS day, sum(consumptionKWh) AS kwh,
       count(*)::BIGINT AS readings, count(*) FILTER (WHERE obtainMethod = 'Estimada')::BIGINT AS estimated
FROM stored GROUP BY ALL
"""
)


def normalize_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings with their epoch-seconds timestamp added."""
    return cons.normalize_consumption(_consumption(spark, tables_dir))


NORMALIZE_CONSUMPTION_SQL = "SELECT *, epoch(datetime)::BIGINT AS timestamp FROM consumption"


def sort_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings numbered by time within each supply's series."""
    return cons.sort_series(_stored(spark, tables_dir))


SORT_SERIES_SQL = (
    "WITH "
    + _STORED_SQL
    + " SELECT cups, data_type, datetime, row_number() OVER (PARTITION BY cups, data_type ORDER BY datetime)::BIGINT AS pos,"
    + " consumptionKWh FROM stored"
)


def route_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stored readings once per route {source}_{type}_{account} and count each route."""
    stored = _stored(spark, tables_dir)
    accounts = _supplies(spark, tables_dir).select("cups", "nif").distinct()
    routed = stored.join(accounts, "cups", "inner").withColumn(
        "table_name", F.concat_ws("_", F.lit("consumption"), F.col("data_type"), F.col("nif"))
    )
    root = scratch_path(spark, "routed_consumption")
    # Rows of a table come together before they are written, so that it has few files; a large one is split again.
    routed = routed.select(*cons.STORED_COLUMNS, "nif", "table_name").hint("rebalance", "table_name")
    routed.write.partitionBy("table_name").parquet(root)
    written = spark.read.schema(
        "`row_key` STRING, `cups` STRING, `timestamp` BIGINT, `datetime` TIMESTAMP, `consumptionKWh` DOUBLE, "
        "`obtainMethod` STRING, `data_type` STRING, `nif` STRING, `table_name` STRING"
    ).parquet(root)
    return written.groupBy("table_name", "data_type", "nif").agg(F.count(F.lit(1)).alias("rows"))


ROUTE_TABLES_SQL = (
    "WITH "
    + _STORED_SQL
    + """
SELECT 'consumption_' || s.data_type || '_' || a.nif AS table_name, s.data_type, a.nif, count(*)::BIGINT AS rows
FROM stored s JOIN (SELECT DISTINCT cups, nif FROM supplies) a USING (cups) GROUP BY ALL
"""
)


def composite_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply listings keyed nif~cups~pointType with the key fields out of the payload."""
    keyed = store.composite_row_key(_supplies(spark, tables_dir), ["nif", "cups", "pointType"])
    return keyed.select("row_key", "distributorCode", "validDateFrom", "validDateTo", "address")


COMPOSITE_ROW_KEY_SQL = """
SELECT coalesce(nif, '') || '~' || coalesce(cups, '') || '~' || coalesce(pointType::VARCHAR, '') AS row_key,
       distributorCode, validDateFrom, validDateTo, address FROM supplies
"""


def records_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply listings as wide-column string cells info:<field>."""
    return store.records_to_cells(_supplies(spark, tables_dir), key="cups", family="info")


RECORDS_TO_CELLS_SQL = """
SELECT cups AS row_key, 'info' AS family, q AS qualifier, v AS value FROM (
  SELECT cups, unnest([{'q': 'distributorCode', 'v': distributorCode}, {'q': 'pointType', 'v': pointType::VARCHAR},
                       {'q': 'validDateFrom', 'v': validDateFrom}, {'q': 'validDateTo', 'v': validDateTo},
                       {'q': 'nif', 'v': nif}, {'q': 'address', 'v': address}], recursive := true) FROM supplies)
"""


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption and metering readings in one table by column name."""
    out = store.union_batches(_consumption(spark, tables_dir), read_table(spark, tables_dir, "metering"))
    return out.select(
        "cups", "datetime", "consumptionKWh", "obtainMethod", "data_type", "run_id", "fetched_at", "device", "frequency", "value"
    )


UNION_BATCHES_SQL = """
SELECT cups, datetime, consumptionKWh, obtainMethod, data_type, run_id, fetched_at, NULL::VARCHAR AS device,
       NULL::VARCHAR AS frequency, NULL::DOUBLE AS value FROM consumption
UNION ALL
SELECT NULL, datetime, NULL, NULL, NULL, run_id, fetched_at, device, frequency, value FROM metering
"""


def supply_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supply and type, how many chunks are complete and how many readings are still missing."""
    return inc.supply_completeness(inc.chunk_coverage(_ledger(spark, tables_dir), _consumption(spark, tables_dir)))


SUPPLY_COMPLETENESS_SQL = (
    "WITH cov AS (" + CHUNK_COVERAGE_SQL + ")"
    + """
SELECT cups, data_type, count(*)::BIGINT AS chunks, count(*) FILTER (WHERE complete)::BIGINT AS complete_chunks,
       sum(expected)::BIGINT AS expected, sum(landed)::BIGINT AS landed, sum(missing)::BIGINT AS missing
FROM cov GROUP BY ALL
"""
)


def consumption_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly data quality per supply: how many stored readings are estimated, missing or negative."""
    return cons.consumption_quality(_stored(spark, tables_dir))


CONSUMPTION_QUALITY_SQL = (
    "WITH "
    + _STORED_SQL
    + """
SELECT cups, data_type, CAST(date_trunc('month', timezone('Europe/Madrid', datetime)) AS DATE) AS month,
       count(*)::BIGINT AS readings, count(*) FILTER (WHERE obtainMethod = 'Estimada')::BIGINT AS estimated,
       count(*) FILTER (WHERE consumptionKWh IS NULL)::BIGINT AS missing_values,
       count(*) FILTER (WHERE consumptionKWh < 0)::BIGINT AS negative_values
FROM stored GROUP BY ALL
"""
)


def peak_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest power drawn per supply, year and tariff period, for a review of contracted power."""
    return cons.peak_power(read_table(spark, tables_dir, "max_power"))


PEAK_POWER_SQL = (
    "WITH s AS (SELECT * FROM max_power QUALIFY row_number() OVER (PARTITION BY cups, datetime ORDER BY fetched_at DESC) = 1), p AS ("
    + " UNION ALL ".join(f"SELECT cups, {n} AS period, datetime_period_{n} AS t, maxPower_period_{n} AS power FROM s" for n in range(1, 7))
    + """)
SELECT cups, year(timezone('Europe/Madrid', t))::INTEGER AS year, period, max(power) AS peak,
       first(t ORDER BY power DESC, t) AS peak_at, count(*) AS records
FROM p WHERE t IS NOT NULL AND power IS NOT NULL GROUP BY ALL
"""
)


def tenant_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly electricity use of each top-level organization over all supplies of the accounts below it."""
    accounts = gr.resolve_root_tenant(read_table(spark, tables_dir, "graph_nodes"))
    return cons.tenant_energy(accounts, _supplies(spark, tables_dir), _consumption(spark, tables_dir))


def _tenant_energy_sql() -> str:
    from gridkeep.jobs.graph import RESOLVE_ROOT_TENANT_SQL

    return f"""
WITH t AS ({RESOLVE_ROOT_TENANT_SQL}),
o AS (SELECT DISTINCT s.cups, t.root_id, t.namespace FROM supplies s JOIN t ON t.username = s.nif),
c AS (SELECT * FROM consumption QUALIFY row_number() OVER (PARTITION BY cups, datetime
        ORDER BY fetched_at DESC, run_id DESC, consumptionKWh DESC NULLS LAST, obtainMethod DESC NULLS LAST) = 1)
SELECT o.root_id, date_trunc('month', timezone('Europe/Madrid', c.datetime))::DATE AS month, any_value(o.namespace) AS namespace,
       count(DISTINCT c.cups) AS supplies, count(*) AS readings, count(*) FILTER (WHERE c.obtainMethod = 'Estimada') AS estimated,
       sum(c.consumptionKWh) AS kwh
FROM c JOIN o USING (cups) GROUP BY 1, 2
"""


TENANT_ENERGY_SQL = _tenant_energy_sql()


def normalize_max_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-power records with epoch times; periods without a time lose their power."""
    return cons.normalize_max_power(read_table(spark, tables_dir, "max_power"))


def fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One call per chunk to repair, answered from landed readings, with its status and number of records."""
    supplies = _supplies(spark, tables_dir)
    requests = inc.request_details(inc.select_repair_chunks(_ledger(spark, tables_dir)), supplies)
    fetcher = fetch.with_statuses(fetch.consumption_table_fetcher(_consumption(spark, tables_dir)), inc.LEDGER_KEYS)
    landed = fetch.fetch_with_journal(requests, fetcher, inc.LEDGER_KEYS, scratch_path(spark, "requests"), waves=2)
    return landed.where("_status IS NOT NULL").select(
        *inc.LEDGER_KEYS, F.col("_status").alias("status"), F.col("_records").alias("records"), F.col("_error").alias("error")
    )


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures that late or corrected readings have changed since they were reported."""
    return cons.restated_months(_consumption(spark, tables_dir), REPORTED_AT)


RESTATED_MONTHS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY cups, datetime, fetched_at < TIMESTAMPTZ '2023-12-01 00:00:00+00'
             ORDER BY fetched_at DESC, run_id DESC, consumptionKWh DESC NULLS LAST, obtainMethod DESC NULLS LAST) AS n,
             fetched_at < TIMESTAMPTZ '2023-12-01 00:00:00+00' AS old FROM consumption),
r AS (SELECT cups, datetime, bool_or(old) AS reported, max(consumptionKWh) FILTER (WHERE old) AS a,
             CASE WHEN bool_and(old) THEN max(consumptionKWh) ELSE max(consumptionKWh) FILTER (WHERE NOT old) END AS b
      FROM f WHERE n = 1 GROUP BY ALL)
SELECT cups, date_trunc('month', timezone('Europe/Madrid', datetime))::DATE AS month, count(*) FILTER (WHERE NOT reported) AS added,
       count(*) FILTER (WHERE reported AND a IS DISTINCT FROM b) AS changed, sum(a) AS reported_kwh, sum(b) AS current_kwh
FROM r GROUP BY 1, 2 HAVING month < DATE '2023-12-01' AND bool_or(reported) AND added + changed > 0
"""


def energy_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base load, heating and cooling of each supply by outdoor temperature, for weather-corrected savings."""
    stored = store.latest_per_key(
        _consumption(spark, tables_dir), ["cups", "datetime"], ["fetched_at", "run_id", "consumptionKWh", "obtainMethod"]
    )
    temperatures = wx.daily_temperatures(wx.latest_values(wx.weather_values(read_table(spark, tables_dir, "weather"))))
    positions = gr.account_positions(read_table(spark, tables_dir, "graph_nodes"))
    return signature.energy_signature(stored, _supplies(spark, tables_dir), positions, temperatures)
