"""DuckDB SQL fragments restating the cleaning rules, for the reference SQL
of each query (tests run that SQL over the same tables and compare).

They state the rules independently of the Spark code: null tokens, the
period, region-code and value checks, and the label split.
"""

from __future__ import annotations

from feedstar.config import MISSING_TOKENS

# Unicode White_Space characters, as a regex character class body.
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({TOKENS}))"


def trim_ws(e: str) -> str:
    return f"regexp_replace({e}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def is_period(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)"


def period_date(c: str) -> str:
    return f"CASE WHEN {is_period(c)} THEN make_date(CAST(substr({c}, 1, 4) AS INT), CAST(substr({c}, 6, 2) AS INT), 1) END"


def good_dguid(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '[0-9]{{2}}$'), false)"


def region_id(c: str) -> str:
    return f"CASE WHEN {good_dguid(c)} THEN CAST(right({c}, 2) AS INT) END"


def number(c: str) -> str:
    t = trim_ws(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def code(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, ' \\[[^\\]]*\\]') THEN regexp_extract({c}, ' \\[([^\\]]*)\\]', 1) END"


def name(c: str) -> str:
    stripped = f"regexp_replace({c}, '(?s)[{WS}]* \\[.*\\]', '')"
    return trim_ws(f"CASE WHEN regexp_matches({c}, ' \\[[^\\]]*\\]') THEN {stripped} ELSE {c} END")


SIX = "ref_date, geo, dguid, seasonal_adjustment, naics, value"
ANY_MISSING = " OR ".join(missing(c) for c in SIX.split(", "))
REASONS = (
    "list_filter([CASE WHEN NOT " + is_period("ref_date") + " THEN 'ref_date' END, "
    "CASE WHEN NOT " + good_dguid("dguid") + " THEN 'dguid' END, "
    "CASE WHEN " + number("value") + " IS NULL THEN 'value' END], lambda x: x IS NOT NULL)"
)

def clean_ctes(source: str = "sales_feed") -> str:
    """Clean rows (distinct, value as a double), their keys and staged facts
    of the feed rows in ``source``."""
    return CLEAN_CTES.replace("FROM sales_feed\n", f"FROM {source}\n")


# Clean rows (distinct, value as a double) and their keys.
CLEAN_CTES = f"""
annotated AS (
  SELECT {SIX}, NOT ({ANY_MISSING}) AS complete, {REASONS} AS reasons
  FROM sales_feed
),
clean AS (
  SELECT DISTINCT ref_date, geo, dguid, seasonal_adjustment, naics, {number("value")} AS value
  FROM annotated WHERE complete AND len(reasons) = 0
),
keyed AS (
  SELECT *, {period_date("ref_date")} AS date_sales, {region_id("dguid")} AS id_province,
         {code("naics")} AS id_naics, {name("naics")} AS name_naics
  FROM clean
),
staged AS (
  SELECT DISTINCT date_sales, id_province, seasonal_adjustment, id_naics, value
  FROM keyed WHERE id_naics IS NOT NULL
)"""

# Dimensions after a whole-feed load (new keys take their earliest month).
DIMENSION_CTES = f"""
adj_new AS (
  SELECT l.name FROM (SELECT DISTINCT seasonal_adjustment AS name FROM keyed) l
  WHERE l.name NOT IN (SELECT name FROM stored_adjustment)
),
adj_dim AS (
  SELECT CAST(id AS INT) AS id, name FROM stored_adjustment
  UNION ALL
  SELECT CAST((SELECT coalesce(max(id), 0) FROM stored_adjustment) + row_number() OVER (ORDER BY name) AS INT), name
  FROM adj_new
),
reg_cand AS (
  SELECT m.id, m.name, l.latitude, l.longitude, m.first_month
  FROM (SELECT id_province AS id, geo AS name, min(ref_date) AS first_month FROM keyed GROUP BY 1, 2) m
  JOIN region_lookup l ON l.name = m.name
  WHERE m.id NOT IN (SELECT id FROM stored_region)
),
reg_first AS (
  SELECT * FROM reg_cand c
  WHERE c.first_month = (SELECT min(first_month) FROM reg_cand d WHERE d.id = c.id)
),
reg_new AS (
  SELECT id, min(name) AS name, min(latitude) AS latitude, min(longitude) AS longitude
  FROM reg_first GROUP BY id
  HAVING count(*) = 1 AND length(min(name)) <= 50
     AND coalesce(length(min(latitude)), 0) <= 20 AND coalesce(length(min(longitude)), 0) <= 20
),
reg_dim AS (
  SELECT CAST(id AS INT) AS id, name, latitude, longitude FROM stored_region
  UNION ALL SELECT CAST(id AS INT), name, latitude, longitude FROM reg_new
),
ind_pairs AS (
  SELECT id_naics AS id, name_naics AS name, min(ref_date) AS first_month
  FROM keyed WHERE id_naics IS NOT NULL GROUP BY 1, 2
),
ind_first AS (
  SELECT * FROM ind_pairs p
  WHERE p.id NOT IN (SELECT id FROM stored_industry)
    AND p.first_month = (SELECT min(first_month) FROM ind_pairs q WHERE q.id = p.id)
),
ind_new AS (
  SELECT id, min(name) AS name FROM ind_first GROUP BY id
  HAVING count(*) = 1 AND length(id) <= 10 AND length(min(name)) <= 100
),
ind_dim AS (
  SELECT id, name FROM stored_industry UNION ALL SELECT id, name FROM ind_new
),
resolved AS (
  SELECT DISTINCT s.date_sales, CAST(s.id_province AS INT) AS id_province, a.id AS id_seasonal, s.id_naics, s.value
  FROM staged s JOIN adj_dim a ON a.name = s.seasonal_adjustment
),
accepted AS (
  SELECT * FROM resolved
  WHERE id_province IN (SELECT id FROM reg_dim) AND id_naics IN (SELECT id FROM ind_dim)
)"""
