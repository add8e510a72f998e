"""Jobs that count parked vehicles per operator from the directory and garage responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import garage as g
from fleetlake.operators import operator_names, running
from fleetlake.plans.json_sql import fold_sql, json_bool, json_double, json_int, json_size, json_text
from fleetlake.plans import running as running_sql
from fleetlake.plans.running import running_buses_current
from fleetlake.sources import tables as t


def _companies(spark: SparkSession, root: str) -> DataFrame:
    return g.latest_directory(t.operator_directory(spark, root))


def company_directory_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per operator and area of every directory response, names folded."""
    return g.company_directory_flatten(t.operator_directory(spark, root)).drop("fetched_at")


def garage_message_parse(spark: SparkSession, root: str) -> DataFrame:
    """Garage response bodies parsed into nested lines and vehicles."""
    return g.garage_message_parse(t.garage_snapshots(spark, root))


def garage_lines_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each garage response with folded terminal names and a count of one."""
    return g.garage_lines_normalize(t.garage_snapshots(spark, root))


def garage_company_attach(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct garage response paired with each directory entry of its operator."""
    return g.garage_company_attach(t.garage_snapshots(spark, root), _companies(spark, root))


def garage_vehicles_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per parked vehicle entry with its line and operator entry (16 columns)."""
    return g.garage_vehicles_flatten(t.garage_snapshots(spark, root), _companies(spark, root))


def stopped_bus_count(spark: SparkSession, root: str) -> DataFrame:
    """Parked vehicle entries per directory entry and minute snapshot."""
    return g.stopped_bus_count(t.garage_snapshots(spark, root), _companies(spark, root))


def company_areas_collect(spark: SparkSession, root: str) -> DataFrame:
    """Per operator, total and snapshot: the ascending list of its areas."""
    return g.company_areas_collect(stopped_bus_count(spark, root))


def area_list_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Each operator's area list rendered as text such as '[1, 8]' for CSV output."""
    return g.area_list_to_text(company_areas_collect(spark, root))


def garage_region_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The garage model: per operator at the latest snapshot, areas and regions as lists."""
    return g.garage_region_rollup(stopped_bus_count(spark, root), t.fleet_regions(spark, root))


def garage_feed_publish(spark: SparkSession, root: str) -> DataFrame:
    """Garage messages (key and value bytes) carrying their operator entry."""
    return g.garage_feed_publish(t.garage_snapshots(spark, root), _companies(spark, root)).select("key", "value")


def operator_fleet_status(spark: SparkSession, root: str) -> DataFrame:
    """Per operator: buses running now (served model) and parked at the latest garage poll."""
    companies = _companies(spark, root)
    links = operator_names.operator_name_link(t.line_catalog(spark, root), companies)
    return running.operator_fleet_status(running_buses_current(spark, root), stopped_bus_count(spark, root), links, companies)


def garage_region_totals(spark: SparkSession, root: str) -> DataFrame:
    """Parked buses per region at every garage snapshot, each operator counted once per region."""
    return g.garage_region_totals(stopped_bus_count(spark, root), t.fleet_regions(spark, root))


# Reference SQL (DuckDB dialect) over the landed tables.

_GARAGE_COUNTS = """
WITH latest_doc AS (
  SELECT body FROM operator_directory
  WHERE fetched_at = (SELECT max(fetched_at) FROM operator_directory)
    AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
top_entries AS (
  SELECT body, unnest(json_keys(body)) AS k FROM latest_doc),
area_lists AS (
  SELECT json_extract(body, '$."' || k || '"') AS v FROM top_entries
  WHERE json_type(body, '$."' || k || '"') = 'ARRAY'),
areas AS (
  SELECT json_extract(v, '$[' || i || ']') AS area
  FROM area_lists, range(CAST(json_array_length(v) AS BIGINT)) t(i)),
ops AS (
  SELECT json_extract(area, '$.e[' || j || ']') AS op
  FROM areas, range(CAST(json_array_length(area, '$.e') AS BIGINT)) t(j)
  WHERE json_type(area, '$.e') = 'ARRAY'),
entries AS (
  SELECT DISTINCT
    CASE WHEN json_type(op, '$.a') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(op, '$.a') AS INTEGER) END AS a,
    CASE WHEN json_type(op, '$.c') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(op, '$.c') AS INTEGER) END AS c,
    replace(replace(replace(replace(replace(strip_accents(json_extract_string(op, '$.n')),
      'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O') AS n
  FROM ops),
responses AS (
  SELECT response_id, any_value(company_reference_code) AS code, any_value(fetched_at) AS fetched_at,
         any_value(body) AS body
  FROM garage_snapshots GROUP BY response_id),
lines AS (
  SELECT r.response_id, json_extract(r.body, '$.l[' || i || ']') AS x
  FROM responses r, range(CAST(json_array_length(r.body, '$.l') AS BIGINT)) t(i)
  WHERE r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.l') = 'ARRAY'),
per_response AS (
  SELECT r.response_id, r.code, timezone('UTC', date_trunc('minute', r.fetched_at)) AS ts,
         coalesce(sum(CASE WHEN json_type(l.x, '$.vs') = 'ARRAY' THEN json_array_length(l.x, '$.vs') ELSE 0 END), 0) AS n
  FROM responses r LEFT JOIN lines l ON l.response_id = r.response_id GROUP BY 1, 2, 3),
counts AS (
  SELECT code, ts, sum(n) AS total FROM per_response GROUP BY 1, 2 HAVING sum(n) > 0),
stopped AS (
  SELECT e.a AS code_area_operation, e.c AS company_reference_code, e.n AS company_name,
         CAST(counts.total AS BIGINT) AS total_stopped_buses, counts.ts AS timestamp
  FROM counts JOIN entries e ON e.c = counts.code)"""

PARKED_COUNTS_SQL = _GARAGE_COUNTS + """
SELECT * FROM stopped"""

OPERATOR_AREAS_SQL = _GARAGE_COUNTS + """
SELECT company_reference_code, company_name, total_stopped_buses, timestamp, list_sort(list(code_area_operation)) AS areas
FROM stopped GROUP BY 1, 2, 3, 4"""

OPERATOR_AREAS_TEXT_SQL = _GARAGE_COUNTS + """
SELECT company_reference_code, company_name, total_stopped_buses, timestamp,
       '[' || array_to_string(list_sort(list(code_area_operation)), ', ') || ']' AS areas_text
FROM stopped GROUP BY 1, 2, 3, 4"""

GARAGE_MODEL_SQL = _GARAGE_COUNTS + """
, latest AS (SELECT * FROM stopped WHERE timestamp = (SELECT max(timestamp) FROM stopped))
SELECT l.company_name,
       string_agg(CAST(l.code_area_operation AS VARCHAR), ',' ORDER BY l.code_area_operation, g.region_name, g.region_color) AS agg_code_company_code,
       string_agg(g.region_name, ',' ORDER BY l.code_area_operation, g.region_name, g.region_color) AS agg_region_name,
       string_agg(g.region_color, ',' ORDER BY l.code_area_operation, g.region_name, g.region_color) AS agg_region_color,
       l.total_stopped_buses, l.timestamp
FROM latest l JOIN fleet_regions g ON g.region_id = l.code_area_operation
GROUP BY l.company_name, l.total_stopped_buses, l.timestamp"""

RESPONSE_ENTRIES_SQL = _GARAGE_COUNTS + """
SELECT r.response_id, timezone('UTC', r.fetched_at) AS fetched_at, e.a AS code_area_operation, e.c AS company_reference_code, e.n AS company_name
FROM responses r JOIN entries e ON e.c = r.code"""

PARKED_BY_REGION_SQL = _GARAGE_COUNTS + """
, per_operator AS (
  SELECT s.timestamp, g.region_id, g.region_name, s.company_reference_code, max(s.total_stopped_buses) AS total
  FROM stopped s JOIN fleet_regions g ON g.region_id = s.code_area_operation GROUP BY 1, 2, 3, 4)
SELECT timestamp, region_id, region_name, count(*) AS operators, sum(total) AS parked_buses FROM per_operator GROUP BY 1, 2, 3"""

NORMALISED_LINES_SQL = _GARAGE_COUNTS + f""",
positioned AS (
  SELECT r.response_id, CAST(i AS INTEGER) AS position, json_extract(r.body, '$.l[' || i || ']') AS x
  FROM responses r, range(CAST(json_array_length(r.body, '$.l') AS BIGINT)) t(i)
  WHERE r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.l') = 'ARRAY')
SELECT response_id, position, {json_text('x', 'c')} AS c, {json_int('x', 'cl')} AS cl, {json_int('x', 'sl')} AS sl,
       {fold_sql(json_text('x', 'lt0'))} AS lt0, {fold_sql(json_text('x', 'lt1'))} AS lt1, 1 AS qv,
       {json_size('x', 'vs')} AS vehicles
FROM positioned"""

DIRECTORY_ENTRIES_SQL = f"""
WITH docs AS (
  SELECT response_id, body FROM operator_directory
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
top_entries AS (SELECT response_id, body, unnest(json_keys(body)) AS k FROM docs),
area_lists AS (
  SELECT response_id, json_extract(body, '$."' || k || '"') AS v FROM top_entries
  WHERE json_type(body, '$."' || k || '"') = 'ARRAY'),
areas AS (
  SELECT response_id, json_extract(v, '$[' || i || ']') AS area
  FROM area_lists, range(CAST(json_array_length(v) AS BIGINT)) t(i)),
ops AS (
  SELECT response_id, json_extract(area, '$.e[' || j || ']') AS op
  FROM areas, range(CAST(json_array_length(area, '$.e') AS BIGINT)) t(j)
  WHERE json_type(area, '$.e') = 'ARRAY')
SELECT response_id, {json_int('op', 'a')} AS code_area_operation, {json_int('op', 'c')} AS company_reference_code,
       {fold_sql(json_text('op', 'n'))} AS company_name
FROM ops"""

ATTACHED_RESPONSES_SQL = f"""
WITH listed AS (SELECT DISTINCT * FROM ({DIRECTORY_ENTRIES_SQL})),
periods AS (SELECT response_id, fetched_at, lead(fetched_at) OVER (ORDER BY fetched_at, response_id) AS until FROM operator_directory),
responses AS (
  SELECT response_id, any_value(company_reference_code) AS code, any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM garage_snapshots GROUP BY response_id),
readable AS (
  SELECT response_id, body FROM responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.l') = 'ARRAY'),
lines AS (
  SELECT response_id, json_extract(body, '$.l[' || i || ']') AS x
  FROM readable, range(CAST(json_array_length(body, '$.l') AS BIGINT)) t(i)),
totals AS (
  SELECT r.response_id, CAST(coalesce(sum({json_size('x', 'vs')}), 0) AS BIGINT) AS total
  FROM readable r LEFT JOIN lines l ON l.response_id = r.response_id GROUP BY 1)
SELECT r.response_id, timezone('UTC', r.fetched_at) AS fetched_at, e.code_area_operation, e.company_reference_code, e.company_name, n.total
FROM responses r JOIN listed e ON e.company_reference_code = r.code
JOIN periods p ON p.response_id = e.response_id AND r.fetched_at >= p.fetched_at AND (p.until IS NULL OR r.fetched_at < p.until)
LEFT JOIN totals n ON n.response_id = r.response_id"""

PARKED_VEHICLES_SQL = _GARAGE_COUNTS + f""",
g_lines AS (
  SELECT r.code, json_extract(r.body, '$.l[' || i || ']') AS x
  FROM responses r, range(CAST(json_array_length(r.body, '$.l') AS BIGINT)) t(i)
  WHERE r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.l') = 'ARRAY'),
g_vehicles AS (
  SELECT code, x, json_extract(x, '$.vs[' || j || ']') AS v
  FROM g_lines, range(CAST(json_array_length(x, '$.vs') AS BIGINT)) t(j) WHERE json_type(x, '$.vs') = 'ARRAY')
SELECT {json_text('x', 'c')} AS c, {json_int('x', 'cl')} AS cl, {json_int('x', 'sl')} AS sl,
       {fold_sql(json_text('x', 'lt0'))} AS lt0, {fold_sql(json_text('x', 'lt1'))} AS lt1, 1 AS qv,
       {json_text('v', 'p')} AS p, {json_bool('v', 'a')} AS a, {json_text('v', 'ta')} AS ta,
       {json_double('v', 'py')} AS py, {json_double('v', 'px')} AS px,
       {json_text('v', 'sv')} AS sv, {json_text('v', 'is')} AS "is",
       e.a AS code_area_operation, e.c AS company_reference_code, e.n AS company_name
FROM g_vehicles JOIN entries e ON e.c = g_vehicles.code"""

def _name_words(column: str) -> str:
    """A name's words in lower case without accents, each with a blank on either side."""
    return f"' ' || trim(regexp_replace(lower({fold_sql(column)}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')) || ' '"


FLEET_STATUS_SQL = _GARAGE_COUNTS + f""",
model AS ({running_sql.LATEST_MODEL_SQL}),
ours AS (SELECT DISTINCT company_name, {_name_words("company_name")} AS words FROM line_catalog),
theirs AS (SELECT DISTINCT c, {_name_words("n")} AS words FROM entries WHERE c IS NOT NULL),
fits AS (
  SELECT company_name, c, least(length(ours.words) - length(replace(ours.words, ' ', '')),
                                length(theirs.words) - length(replace(theirs.words, ' ', ''))) AS size
  FROM ours JOIN theirs ON trim(ours.words) <> '' AND trim(theirs.words) <> ''
   AND (contains(ours.words, theirs.words) OR contains(theirs.words, ours.words))),
links AS (
  SELECT company_name, min(c) AS code FROM fits
  WHERE size = (SELECT max(size) FROM fits f WHERE f.company_name = fits.company_name)
  GROUP BY 1 HAVING min(c) = max(c)),
r AS (
  SELECT code, CASE WHEN code IS NULL THEN company_name END AS own,
         count(DISTINCT line_name || chr(1) || CAST(line_number AS VARCHAR)) AS running_lines,
         sum(qtd_running_buses) AS running_buses, max(timestamp) AS running_at
  FROM model LEFT JOIN links USING (company_name) GROUP BY 1, 2),
p AS (
  SELECT company_reference_code AS code, max(total_stopped_buses) AS parked_buses, max(timestamp) AS parked_at
  FROM stopped WHERE timestamp = (SELECT max(timestamp) FROM stopped) GROUP BY 1),
names AS (SELECT c, min(n) AS n FROM entries GROUP BY 1)
SELECT coalesce(r.code, p.code) AS company_reference_code, coalesce(names.n, own) AS company_name,
       coalesce(running_lines, 0) AS running_lines, running_buses, running_at, parked_buses, parked_at
FROM r FULL OUTER JOIN p ON r.code = p.code LEFT JOIN names ON names.c = coalesce(r.code, p.code)"""

# Append mode emits a snapshot's counts once the watermark (the latest snapshot
# of any published message, minus two minutes) has reached it.
WATERMARKED_COUNTS_SQL = _GARAGE_COUNTS + """,
published AS (
  SELECT timezone('UTC', date_trunc('minute', r.fetched_at)) AS ts
  FROM responses r JOIN entries e ON e.c = r.code
  WHERE r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.body) = 'OBJECT')
SELECT * FROM stopped WHERE timestamp <= (SELECT max(ts) FROM published) - INTERVAL 2 MINUTE"""
