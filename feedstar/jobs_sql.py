"""Reference SQL (DuckDB) for the queries in ``feedstar.jobs``.

Each constant restates what one query returns, over the input tables
registered as views under their names.  The tests run both and compare.
Queries whose result cannot be stated in SQL (estimates, streams, work
folders with generated file names) have none.
"""

from __future__ import annotations

from feedstar.operators.sql_fragments import (
    ANY_MISSING,
    CLEAN_CTES,
    DIMENSION_CTES,
    SIX,
    clean_ctes,
    code,
    is_period,
    missing,
    name,
    number,
    period_date,
    region_id,
)

CLEAN_BATCH_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean"

TYPED_FEED_SQL = f"""
SELECT CASE WHEN NOT {missing('ref_date')} THEN {period_date('ref_date')} END AS date_sales,
       geo,
       CASE WHEN NOT {missing('dguid')} THEN {region_id('dguid')} END AS id_province,
       seasonal_adjustment,
       CASE WHEN NOT {missing('naics')} THEN {code('naics')} END AS id_naics,
       CASE WHEN NOT {missing('naics')} THEN {name('naics')} END AS name_naics,
       CASE WHEN NOT {missing('value')} THEN {number('value')} END AS value
FROM sales_feed
"""

NULL_ROW_AUDIT_SQL = f"""
SELECT {SIX},
       list_filter([{', '.join(f"CASE WHEN {missing(c)} THEN '{c}' END" for c in SIX.split(', '))}], lambda x: x IS NOT NULL) AS missing
FROM sales_feed WHERE {ANY_MISSING}
"""

MALFORMED_ROWS_SQL = f"WITH {CLEAN_CTES} SELECT {SIX}, reasons FROM annotated WHERE complete AND len(reasons) > 0"

SPLIT_STAR_FACTS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM staged"

STAGE_ROW_COUNTS_SQL = f"""
WITH {CLEAN_CTES},
s AS (
  SELECT CASE WHEN {is_period('ref_date')} THEN ref_date END AS period,
         count(*) AS read_rows,
         count(*) FILTER (WHERE complete) AS complete_rows,
         count(*) FILTER (WHERE complete AND len(reasons) = 0) AS wellformed_rows
  FROM annotated GROUP BY 1
),
d AS (SELECT ref_date AS period, count(*) AS n FROM clean GROUP BY 1),
f AS (SELECT strftime(date_sales, '%Y-%m') AS period, count(*) AS n FROM staged GROUP BY 1)
SELECT s.period, s.read_rows, s.complete_rows, s.wellformed_rows,
       coalesce(d.n, 0) AS distinct_rows, coalesce(f.n, 0) AS fact_rows
FROM s LEFT JOIN d ON s.period = d.period LEFT JOIN f ON s.period = f.period
"""

FEED_PREVIEW_SQL = f"""
WITH {CLEAN_CTES}
SELECT CAST(row_number() OVER (ORDER BY ref_date, geo, dguid, seasonal_adjustment, naics, value) AS INT) AS row_number, *
FROM clean ORDER BY row_number LIMIT 5
"""

SPLIT_INDUSTRY_LABEL_SQL = f"""
SELECT naics, {code('naics')} AS id_naics, {name('naics')} AS name_naics, {code('naics')} IS NOT NULL AS has_code
FROM (SELECT DISTINCT naics FROM sales_feed WHERE NOT {missing('naics')})
"""

READ_FEED_COLUMNS_SQL = """
SELECT ref_date AS date_sales, geo AS name_province, dguid AS id_province,
       seasonal_adjustment AS name_seasonal_adjustment, naics AS name_naics, value
FROM sales_feed
"""

REVISED_FACT_KEYS_SQL = f"""
WITH {CLEAN_CTES}
SELECT date_sales, id_province, seasonal_adjustment, id_naics, count(*) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM staged GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

ORPHAN_REGIONS_SQL = f"""
WITH {CLEAN_CTES}
SELECT id_province, geo, count(*) AS clean_rows,
       id_province IN (SELECT id FROM stored_region) AS id_stored
FROM keyed WHERE geo NOT IN (SELECT name FROM region_lookup)
GROUP BY 1, 2
"""

REGION_ID_CONFLICTS_SQL = f"""
WITH {CLEAN_CTES},
m AS (SELECT id_province, geo, min(ref_date) AS first_month FROM keyed GROUP BY 1, 2)
SELECT id_province, list_sort(list(geo)) AS names,
       list_sort(list_filter(list(CASE WHEN geo IN (SELECT name FROM region_lookup) THEN geo END), lambda x: x IS NOT NULL)) AS matched,
       min(first_month) AS first_month
FROM m GROUP BY 1 HAVING count(*) >= 2
"""

CONFLICTING_INDUSTRY_NAMES_SQL = f"""
WITH {CLEAN_CTES},
p AS (SELECT id_naics AS id, name_naics AS name, min(ref_date) AS first_month FROM keyed WHERE id_naics IS NOT NULL GROUP BY 1, 2),
c AS (SELECT id, list_sort(list(name)) AS names, min(first_month) AS earliest FROM p GROUP BY 1 HAVING count(*) >= 2),
f AS (SELECT p.id, CASE WHEN count(*) = 1 THEN min(p.name) END AS first_name FROM p JOIN c ON p.id = c.id AND p.first_month = c.earliest GROUP BY 1)
SELECT c.id AS id_naics, c.names, f.first_name, s.name AS stored_name
FROM c LEFT JOIN f ON c.id = f.id LEFT JOIN stored_industry s ON s.id = c.id
"""

OVERLONG_VALUES_SQL = f"""
WITH {CLEAN_CTES},
reg AS (SELECT DISTINCT l.name, l.latitude, l.longitude FROM keyed k JOIN region_lookup l ON l.name = k.geo),
v AS (
  SELECT 'region' AS dimension, 'name' AS column_name, name AS value, 50 AS max_length FROM reg
  UNION ALL SELECT 'region', 'latitude', latitude, 20 FROM reg
  UNION ALL SELECT 'region', 'longitude', longitude, 20 FROM reg
  UNION ALL SELECT DISTINCT 'adjustment', 'name', seasonal_adjustment, 50 FROM keyed
  UNION ALL SELECT DISTINCT 'industry', 'id', id_naics, 10 FROM keyed WHERE id_naics IS NOT NULL
  UNION ALL SELECT DISTINCT 'industry', 'name', name_naics, 100 FROM keyed WHERE id_naics IS NOT NULL
)
SELECT DISTINCT dimension, column_name, value, CAST(length(value) AS INT) AS length, CAST(max_length AS INT) AS max_length
FROM v WHERE length(value) > max_length
"""

RENAMED_MEMBERS_SQL = f"""
WITH {CLEAN_CTES}
SELECT DISTINCT 'region' AS dimension, CAST(s.id AS VARCHAR) AS id, s.name AS stored_name, k.geo AS feed_name
FROM keyed k JOIN stored_region s ON s.id = k.id_province
WHERE k.geo IN (SELECT name FROM region_lookup) AND k.geo <> s.name
UNION ALL
SELECT DISTINCT 'industry', s.id, s.name, k.name_naics
FROM keyed k JOIN stored_industry s ON s.id = k.id_naics
WHERE k.name_naics <> s.name
"""

ORPHAN_FACT_KEYS_SQL = """
SELECT 'id_province' AS key_column, CAST(id_province AS VARCHAR) AS key_value, count(*) AS fact_rows
FROM stored_facts WHERE id_province IS NOT NULL AND id_province NOT IN (SELECT id FROM stored_region) GROUP BY 2
UNION ALL
SELECT 'id_seasonal', CAST(id_seasonal AS VARCHAR), count(*)
FROM stored_facts WHERE id_seasonal IS NOT NULL AND id_seasonal NOT IN (SELECT id FROM stored_adjustment) GROUP BY 2
UNION ALL
SELECT 'id_naics', id_naics, count(*)
FROM stored_facts WHERE id_naics IS NOT NULL AND id_naics NOT IN (SELECT id FROM stored_industry) GROUP BY 2
"""

DIMENSION_KEY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT 'dim_province' AS "table", CAST(id AS VARCHAR) AS id FROM stored_region
  UNION ALL SELECT 'dim_naics', id FROM stored_industry
  UNION ALL SELECT 'dim_seasonal_adjustment', CAST(id AS VARCHAR) FROM stored_adjustment
  UNION ALL SELECT 'dim_file_log', CAST(id AS VARCHAR) FROM load_log
)
SELECT "table", id, count(*) AS rows FROM k GROUP BY 1, 2 HAVING count(*) > 1 OR id IS NULL
"""

DUPLICATE_STORED_FACTS_SQL = """
SELECT date_sales, id_province, id_seasonal, id_naics, value, count(*) AS copies
FROM stored_facts GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_LOG_ENTRIES_SQL = """
SELECT date_sales, file_name, count(*) AS entries, list_sort(list(id)) AS ids, min(file_date) AS first_loaded
FROM load_log GROUP BY 1, 2 HAVING count(*) >= 2
"""

UNLOADED_MONTHS_SQL = """
SELECT c.month, (SELECT count(*) FROM sales_feed f WHERE f.ref_date = c.month) AS feed_rows
FROM (SELECT DISTINCT cursor AS month FROM cursor_history WHERE cursor <> '0000-00') c
WHERE c.month NOT IN (SELECT date_sales FROM load_log)
"""

BUILD_ADJUSTMENT_DIMENSION_SQL = f"WITH {CLEAN_CTES}, {DIMENSION_CTES} SELECT * FROM adj_dim WHERE name IN (SELECT name FROM adj_new)"
LOAD_ADJUSTMENT_DIMENSION_SQL = f"WITH {CLEAN_CTES}, {DIMENSION_CTES} SELECT * FROM adj_dim"

BUILD_REGION_DIMENSION_SQL = f"""
WITH {CLEAN_CTES}
SELECT DISTINCT CAST(k.id_province AS INT) AS id, k.geo AS name, l.latitude, l.longitude
FROM keyed k JOIN region_lookup l ON l.name = k.geo
"""
LOAD_REGION_DIMENSION_SQL = f"WITH {CLEAN_CTES}, {DIMENSION_CTES} SELECT * FROM reg_dim"

BUILD_INDUSTRY_DIMENSION_SQL = f"WITH {CLEAN_CTES}, {DIMENSION_CTES} SELECT * FROM ind_pairs"
LOAD_INDUSTRY_DIMENSION_SQL = f"WITH {CLEAN_CTES}, {DIMENSION_CTES} SELECT * FROM ind_dim"

RESOLVE_FACT_KEYS_SQL = f"WITH {CLEAN_CTES}, {DIMENSION_CTES} SELECT * FROM resolved"

QUARANTINE_REJECTS_SQL = f"""
WITH {CLEAN_CTES}, {DIMENSION_CTES},
r AS (
  SELECT {SIX},
    CASE WHEN len(reasons) > 0 THEN 'malformed'
         WHEN {code('naics')} IS NOT NULL AND {region_id('dguid')} NOT IN (SELECT id FROM reg_dim) THEN 'orphan_region'
         WHEN {code('naics')} IS NOT NULL AND {code('naics')} NOT IN (SELECT id FROM ind_dim) THEN 'orphan_industry'
    END AS reason
  FROM annotated WHERE complete
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

REJECTS_BY_REASON_SQL = f"""
WITH q AS ({QUARANTINE_REJECTS_SQL})
SELECT CASE WHEN {is_period('ref_date')} THEN ref_date END AS period, reason, count(*) AS rejected_rows
FROM q GROUP BY 1, 2
"""


def _load_sql(source: str, replace: bool) -> str:
    keep = "WHERE date_sales NOT IN (SELECT DISTINCT date_sales FROM keyed)" if replace else ""
    return f"""
WITH {clean_ctes(source)}, {DIMENSION_CTES}
SELECT date_sales, CAST(id_province AS INT) AS id_province, CAST(id_seasonal AS INT) AS id_seasonal, id_naics, value
FROM stored_facts {keep}
UNION ALL SELECT * FROM accepted
"""


BATCH_2010 = "(SELECT * FROM sales_feed WHERE ref_date >= '2010-01' AND ref_date <= '2010-12')"
MONTH_2015_06 = "(SELECT * FROM sales_feed WHERE ref_date = '2015-06')"

LOAD_FACTS_REPLACE_MONTHS_SQL = _load_sql(BATCH_2010, True)
LOAD_FACTS_APPEND_SQL = _load_sql(BATCH_2010, False)
STAR_BACKFILL_SQL = _load_sql("sales_feed", True)

RECONCILE_FACTS_WITH_FEED_SQL = f"""
WITH {CLEAN_CTES}, {DIMENSION_CTES},
held AS (SELECT date_sales, id_province, id_seasonal, id_naics, value, count(*) AS copies FROM stored_facts GROUP BY ALL),
months AS (SELECT date_sales FROM accepted UNION SELECT date_sales FROM held),
e AS (
  SELECT a.date_sales, count(*) AS n, count(h.copies) AS matched
  FROM accepted a LEFT JOIN held h USING (date_sales, id_province, id_seasonal, id_naics, value) GROUP BY 1
),
h AS (
  SELECT h.date_sales, count(*) AS n, sum(copies - 1) AS repeated,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM accepted a WHERE a.date_sales = h.date_sales AND a.id_province = h.id_province AND a.id_seasonal = h.id_seasonal
             AND a.id_naics = h.id_naics AND a.value = h.value)
           AND EXISTS (
           SELECT 1 FROM accepted a WHERE a.date_sales = h.date_sales AND a.id_province = h.id_province AND a.id_seasonal = h.id_seasonal
             AND a.id_naics = h.id_naics)) AS other_value
  FROM held h GROUP BY 1
)
SELECT m.date_sales, coalesce(e.n, 0), coalesce(h.n, 0), coalesce(e.matched, 0), coalesce(e.n - e.matched, 0),
       coalesce(h.n, 0) - coalesce(e.matched, 0), coalesce(h.other_value, 0), CAST(coalesce(h.repeated, 0) AS BIGINT)
FROM months m LEFT JOIN e ON e.date_sales IS NOT DISTINCT FROM m.date_sales LEFT JOIN h ON h.date_sales IS NOT DISTINCT FROM m.date_sales
"""

REPAIR_WAREHOUSE_SQL = f"""
WITH {CLEAN_CTES}, {DIMENSION_CTES}
SELECT date_sales, id_province, id_seasonal, id_naics, value, count(*) AS copies,
       list_filter([
         CASE WHEN NOT coalesce(id_province IN (SELECT id FROM reg_dim), false) THEN 'id_province' END,
         CASE WHEN NOT coalesce(id_seasonal IN (SELECT id FROM stored_adjustment), false) THEN 'id_seasonal' END,
         CASE WHEN NOT coalesce(id_naics IN (SELECT id FROM ind_dim), false) THEN 'id_naics' END
       ], lambda x: x IS NOT NULL) AS missing_keys
FROM stored_facts GROUP BY date_sales, id_province, id_seasonal, id_naics, value
"""

STAR_LOAD_MONTH_SQL = f"WITH {clean_ctes(MONTH_2015_06)}, {DIMENSION_CTES} SELECT * FROM accepted"
STAR_LOAD_RERUN_SQL = STAR_LOAD_MONTH_SQL

MONTH_SALES_WITH_NAMES_SQL = f"""
WITH {clean_ctes(MONTH_2015_06)}, {DIMENSION_CTES}
SELECT a.date_sales, r.name AS region, r.latitude, r.longitude, a.id_naics AS industry_code,
       i.name AS industry, d.name AS adjustment, a.value
FROM accepted a
LEFT JOIN reg_dim r ON r.id = a.id_province
LEFT JOIN ind_dim i ON i.id = a.id_naics
LEFT JOIN adj_dim d ON d.id = a.id_seasonal
"""

# Month values of the accepted backfill facts.
_MV = f"""
WITH {CLEAN_CTES}, {DIMENSION_CTES},
mv AS (
  SELECT id_province, id_seasonal, id_naics, date_sales, avg(value) AS value
  FROM accepted GROUP BY 1, 2, 3, 4
)"""

MONTHLY_SALES_BY_REGION_SQL = f"""
WITH {CLEAN_CTES}, {DIMENSION_CTES}
SELECT a.date_sales, a.id_province, a.id_seasonal,
       (SELECT min(name) FROM reg_dim r WHERE r.id = a.id_province) AS region,
       (SELECT min(name) FROM adj_dim d WHERE d.id = a.id_seasonal) AS adjustment,
       sum(a.value) AS total, count(*) AS facts
FROM accepted a GROUP BY 1, 2, 3
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""{_MV}
SELECT c.*, p.value AS prior_value,
       CASE WHEN p.value IS NOT NULL AND p.value <> 0 THEN c.value / p.value - 1 END AS growth
FROM mv c LEFT JOIN mv p
  ON p.id_province = c.id_province AND p.id_seasonal = c.id_seasonal AND p.id_naics = c.id_naics
 AND p.date_sales = CAST(c.date_sales - INTERVAL 12 MONTH AS DATE)
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""{_MV}
SELECT c.*, p.value AS prior_value, c.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN (c.value - p.value) / p.value END AS pct_change
FROM mv c LEFT JOIN mv p
  ON p.id_province = c.id_province AND p.id_seasonal = c.id_seasonal AND p.id_naics = c.id_naics
 AND p.date_sales = CAST(c.date_sales - INTERVAL 1 MONTH AS DATE)
"""

ROLLING_TWELVE_MONTH_SALES_SQL = f"""{_MV}
SELECT c.id_province, c.id_seasonal, c.id_naics, c.date_sales, sum(p.value) AS rolling_sum,
       CAST(count(*) AS INT) AS months_present
FROM mv c JOIN mv p
  ON p.id_province = c.id_province AND p.id_seasonal = c.id_seasonal AND p.id_naics = c.id_naics
 AND p.date_sales > CAST(c.date_sales - INTERVAL 12 MONTH AS DATE) AND p.date_sales <= c.date_sales
GROUP BY 1, 2, 3, 4
"""

INDUSTRY_SHARE_OF_REGION_SQL = f"""{_MV}
SELECT c.*, t.value AS total, CASE WHEN t.value <> 0 THEN c.value / t.value END AS share
FROM mv c LEFT JOIN mv t
  ON t.id_province = c.id_province AND t.id_seasonal = c.id_seasonal AND t.id_naics = '31-33'
 AND t.date_sales = c.date_sales
WHERE c.id_naics <> '31-33'
"""

TOP_INDUSTRIES_PER_REGION_SQL = f"""{_MV},
an AS (
  SELECT CAST(year(date_sales) AS INT) AS year, id_province, id_seasonal, id_naics, sum(value) AS annual_value
  FROM mv WHERE id_naics <> '31-33' GROUP BY 1, 2, 3, 4
),
rk AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, id_province, id_seasonal ORDER BY annual_value DESC, id_naics) AS INT) AS rank
  FROM an
)
SELECT year, id_province, id_seasonal, rank, id_naics, annual_value FROM rk WHERE rank <= 5
"""

ADJUSTED_VS_UNADJUSTED_GAP_SQL = f"""{_MV}
SELECT a.id_province, a.id_naics, a.date_sales, a.value AS adjusted, u.value AS unadjusted,
       CASE WHEN u.value <> 0 THEN a.value / u.value END AS ratio
FROM mv a JOIN mv u
  ON u.id_province = a.id_province AND u.id_naics = a.id_naics AND u.date_sales = a.date_sales
WHERE a.id_seasonal = (SELECT min(id) FROM adj_dim WHERE name = 'Seasonally adjusted')
  AND u.id_seasonal = (SELECT min(id) FROM adj_dim WHERE name = 'Unadjusted')
"""

REGION_MAP_TOTALS_SQL = f"""{_MV}
SELECT r.id, r.name, r.latitude, r.longitude, sum(m.value) AS annual_value, CAST(count(*) AS INT) AS months
FROM mv m JOIN reg_dim r ON r.id = m.id_province
WHERE year(m.date_sales) = 2022 AND m.id_naics = '31-33'
  AND m.id_seasonal = (SELECT min(id) FROM adj_dim WHERE name = 'Unadjusted')
GROUP BY 1, 2, 3, 4
"""

SERIES_COVERAGE_SQL = f"""
WITH {CLEAN_CTES}, {DIMENSION_CTES}
SELECT id_province, id_seasonal, id_naics, min(date_sales) AS first_month, max(date_sales) AS last_month,
       CAST(count(DISTINCT date_sales) AS INT) AS months_present,
       CAST(date_diff('month', min(date_sales), max(date_sales)) + 1 - count(DISTINCT date_sales) AS INT) AS months_missing
FROM accepted GROUP BY 1, 2, 3
"""

LATEST_VALUE_PER_SERIES_SQL = f"""{_MV}
SELECT id_province, id_seasonal, id_naics, max(date_sales) AS latest_month, arg_max(value, date_sales) AS value
FROM mv GROUP BY 1, 2, 3
"""

NEXT_EXTRACT_MONTH_SQL = """
WITH c AS (SELECT CASE WHEN max(cursor) <> '0000-00' THEN max(cursor) END AS cursor FROM cursor_history),
t AS (
  SELECT coalesce(strftime(CAST(strptime(cursor || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS DATE), '%Y-%m'), '2004-01') AS target_month, cursor
  FROM c
)
SELECT target_month, cursor, EXISTS (SELECT 1 FROM sales_feed WHERE ref_date = target_month) AS has_rows FROM t
"""

EXTRACT_NEXT_MONTH_SQL = f"""
WITH n AS ({NEXT_EXTRACT_MONTH_SQL})
SELECT * FROM sales_feed WHERE ref_date = (SELECT target_month FROM n)
"""

EXTRACT_BACKFILL_SQL = f"""
WITH n AS ({NEXT_EXTRACT_MONTH_SQL}),
m AS (
  SELECT DISTINCT ref_date AS month FROM sales_feed
  WHERE {is_period('ref_date')} AND ref_date >= (SELECT target_month FROM n)
),
r AS (
  SELECT month,
         (CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT))
         - (SELECT CAST(substr(target_month, 1, 4) AS INT) * 12 + CAST(substr(target_month, 6, 2) AS INT) FROM n)
         - (row_number() OVER (ORDER BY month) - 1) AS gap
  FROM m
)
SELECT * FROM sales_feed WHERE ref_date IN (SELECT month FROM r WHERE gap = 0)
"""

LATE_FEED_ROWS_SQL = """
WITH e AS (SELECT cursor, min(set_at) AS extracted_at FROM cursor_history WHERE cursor <> '0000-00' GROUP BY 1)
SELECT f.*, e.extracted_at FROM sales_feed f JOIN e ON e.cursor = f.ref_date WHERE f.release_time > e.extracted_at
"""

FEED_MONTH_GAPS_SQL = f"""
WITH m AS (SELECT DISTINCT ref_date AS month FROM sales_feed WHERE {is_period('ref_date')}),
b AS (SELECT min(month) AS lo, max(month) AS hi FROM m),
cal AS (
  SELECT strftime(d, '%Y-%m') AS month
  FROM b, range(CAST(strptime(lo || '-01', '%Y-%m-%d') AS DATE), CAST(strptime(hi || '-01', '%Y-%m-%d') AS DATE), INTERVAL 1 MONTH) t(d)
)
SELECT month FROM cal WHERE month > (SELECT lo FROM b) AND month NOT IN (SELECT month FROM m)
"""

_LINEAGE = """
SELECT path,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       CASE WHEN regexp_matches(path, '(^|/)period=[^/]*/') THEN substr(regexp_extract(path, '(^|/)period=([^/]*)/', 2), 1, 7)
            ELSE substr(regexp_extract(path, '([^/]*)$', 1), 1, 7) END AS period,
       ends_with(path, '.csv') AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
         AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_') AS is_candidate,
       substr(regexp_extract(path, '([^/]*)$', 1), 1, 7) AS legacy_period,
       modification_time, length
FROM landing_files
"""

LANDING_FILE_LINEAGE_SQL = f"SELECT path, file_name, period, is_candidate, legacy_period FROM ({_LINEAGE})"

PENDING_LANDING_FILES_SQL = f"""
SELECT path, file_name, period, modification_time, length FROM ({_LINEAGE}) l
WHERE is_candidate AND NOT EXISTS (SELECT 1 FROM load_log g WHERE g.date_sales = l.period AND g.file_name = l.file_name)
"""

OLDEST_PENDING_FILE_SQL = f"SELECT * FROM ({PENDING_LANDING_FILES_SQL}) ORDER BY modification_time, path LIMIT 1"

LANDING_BACKLOG_BY_MONTH_SQL = f"""
SELECT period, count(*) AS files, sum(length) AS total_bytes, min(modification_time) AS oldest
FROM ({PENDING_LANDING_FILES_SQL}) GROUP BY 1
"""

LOAD_FILE_LOG_SQL = f"""
WITH p AS (SELECT DISTINCT period, file_name FROM ({PENDING_LANDING_FILES_SQL}))
SELECT * FROM load_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM load_log) + row_number() OVER (ORDER BY period, file_name) AS id,
       period AS date_sales, file_name, TIMESTAMP '2027-01-01 00:00:00' AS file_date, 'Processed' AS status
FROM p
"""
