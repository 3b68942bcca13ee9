"""Column names, declared widths and fixed settings of the sales star."""

from __future__ import annotations

# The six feed columns the loader reads, in load order.
REF_DATE = "ref_date"
GEO = "geo"
DGUID = "dguid"
ADJUSTMENT = "seasonal_adjustment"
NAICS = "naics"
VALUE = "value"
LOAD_COLUMNS = (REF_DATE, GEO, DGUID, ADJUSTMENT, NAICS, VALUE)

# Header names of the source CSV for the same six columns.
SOURCE_HEADERS = {
    REF_DATE: "REF_DATE",
    GEO: "GEO",
    DGUID: "DGUID",
    ADJUSTMENT: "Seasonal adjustment",
    NAICS: "North American Industry Classification System (NAICS)",
    VALUE: "VALUE",
}

# Loader names for the six columns (how the staged frame calls them).
LOADER_NAMES = {
    REF_DATE: "date_sales",
    GEO: "name_province",
    DGUID: "id_province",
    ADJUSTMENT: "name_seasonal_adjustment",
    NAICS: "name_naics",
    VALUE: "value",
}

# Every column of the master feed, in file order, with its Spark type.
FEED_COLUMNS = (
    ("ref_date", "string"),
    ("geo", "string"),
    ("dguid", "string"),
    ("uom", "string"),
    ("scalar_factor", "string"),
    ("seasonal_adjustment", "string"),
    ("naics", "string"),
    ("value", "string"),
    ("status", "string"),
    ("vector", "string"),
    ("coordinate", "string"),
    ("decimals", "string"),
    ("terminated", "string"),
    ("release_time", "timestamp_ntz"),
)
FEED_DDL = ", ".join(f"`{n}` {t}" for n, t in FEED_COLUMNS)

# Text read as a missing value: pandas' default null tokens, compared exactly
# (case and surrounding spaces count).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "-NaN", "nan", "-nan",
    "None", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# Declared text widths of the warehouse tables: (table, column) -> characters.
WIDTHS = {
    ("dim_province", "name"): 50,
    ("dim_province", "latitude"): 20,
    ("dim_province", "longitude"): 20,
    ("dim_naics", "id"): 10,
    ("dim_naics", "name"): 100,
    ("dim_seasonal_adjustment", "name"): 50,
    ("dim_file_log", "date_sales"): 7,
    ("dim_file_log", "file_name"): 100,
    ("dim_file_log", "status"): 20,
}
REGION_NAME_WIDTH = WIDTHS[("dim_province", "name")]
COORDINATE_WIDTH = WIDTHS[("dim_province", "latitude")]
INDUSTRY_CODE_WIDTH = WIDTHS[("dim_naics", "id")]
INDUSTRY_NAME_WIDTH = WIDTHS[("dim_naics", "name")]
ADJUSTMENT_NAME_WIDTH = WIDTHS[("dim_seasonal_adjustment", "name")]

# A batch column with each row's turn, for files that share one load.
TURN = "_turn"
# Cursor value meaning "nothing extracted yet".
NO_CURSOR = "0000-00"
# Status written to the load log for a loaded file.
PROCESSED = "Processed"
# Industry code of the all-industries total.
ALL_INDUSTRIES_CODE = "31-33"
# Adjustment labels compared by the adjusted/unadjusted report.
SEASONALLY_ADJUSTED = "Seasonally adjusted"
UNADJUSTED = "Unadjusted"

# Warehouse table schemas (Spark DDL).
DIM_PROVINCE_DDL = "id INT, name STRING, latitude STRING, longitude STRING"
DIM_NAICS_DDL = "id STRING, name STRING"
DIM_ADJUSTMENT_DDL = "id INT, name STRING"
FACT_DDL = "date_sales DATE, id_province INT, id_seasonal INT, id_naics STRING, value DOUBLE"
FILE_LOG_DDL = "id BIGINT, date_sales STRING, file_name STRING, file_date TIMESTAMP_NTZ, status STRING"
CURSOR_DDL = "run_id BIGINT, cursor STRING, set_at TIMESTAMP_NTZ"
REJECT_DDL = (
    "ref_date STRING, geo STRING, dguid STRING, seasonal_adjustment STRING, "
    "naics STRING, value STRING, reason STRING, period STRING"
)

# Rows above this many are never broadcast, whatever the plan says.  The rows
# are keys and dimension members, under 250 characters by the widths above.
MAX_BROADCAST_ROWS = 200_000
