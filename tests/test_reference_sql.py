"""Every query with reference SQL returns what DuckDB returns for it."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark, same
from feedstar import jobs, jobs_sql

CASES = {
    "orphan_fact_keys": (jobs.orphan_fact_keys, jobs_sql.ORPHAN_FACT_KEYS_SQL),
    "duplicate_stored_facts": (jobs.duplicate_stored_facts, jobs_sql.DUPLICATE_STORED_FACTS_SQL),
    "dimension_key_violations": (jobs.dimension_key_violations, jobs_sql.DIMENSION_KEY_VIOLATIONS_SQL),
    "duplicate_log_entries": (jobs.duplicate_log_entries, jobs_sql.DUPLICATE_LOG_ENTRIES_SQL),
    "revised_fact_keys": (jobs.revised_fact_keys, jobs_sql.REVISED_FACT_KEYS_SQL),
    "unloaded_months": (jobs.unloaded_months, jobs_sql.UNLOADED_MONTHS_SQL),
    "rejects_by_reason": (jobs.rejects_by_reason_job, jobs_sql.REJECTS_BY_REASON_SQL),
    "clean_batch": (jobs.clean_batch, jobs_sql.CLEAN_BATCH_SQL),
    "split_star_facts": (jobs.split_star_facts, jobs_sql.SPLIT_STAR_FACTS_SQL),
    "null_row_audit": (jobs.null_row_audit, jobs_sql.NULL_ROW_AUDIT_SQL),
    "malformed_rows": (jobs.malformed_rows, jobs_sql.MALFORMED_ROWS_SQL),
    "stage_row_counts": (jobs.stage_row_counts, jobs_sql.STAGE_ROW_COUNTS_SQL),
    "orphan_regions": (jobs.orphan_regions, jobs_sql.ORPHAN_REGIONS_SQL),
    "region_id_conflicts": (jobs.region_id_conflicts, jobs_sql.REGION_ID_CONFLICTS_SQL),
    "conflicting_industry_names": (jobs.conflicting_industry_names, jobs_sql.CONFLICTING_INDUSTRY_NAMES_SQL),
    "overlong_values": (jobs.overlong_values, jobs_sql.OVERLONG_VALUES_SQL),
    "renamed_members": (jobs.renamed_members, jobs_sql.RENAMED_MEMBERS_SQL),
    "build_adjustment_dimension": (jobs.build_adjustment_dimension_job, jobs_sql.BUILD_ADJUSTMENT_DIMENSION_SQL),
    "load_adjustment_dimension": (jobs.load_adjustment_dimension_job, jobs_sql.LOAD_ADJUSTMENT_DIMENSION_SQL),
    "build_region_dimension": (jobs.build_region_dimension_job, jobs_sql.BUILD_REGION_DIMENSION_SQL),
    "load_region_dimension": (jobs.load_region_dimension_job, jobs_sql.LOAD_REGION_DIMENSION_SQL),
    "build_industry_dimension": (jobs.build_industry_dimension_job, jobs_sql.BUILD_INDUSTRY_DIMENSION_SQL),
    "load_industry_dimension": (jobs.load_industry_dimension_job, jobs_sql.LOAD_INDUSTRY_DIMENSION_SQL),
    "resolve_fact_keys": (jobs.resolve_fact_keys, jobs_sql.RESOLVE_FACT_KEYS_SQL),
    "quarantine_rejects": (jobs.quarantine_rejects_job, jobs_sql.QUARANTINE_REJECTS_SQL),
    "load_facts_replace_months": (jobs.load_facts_replace_months, jobs_sql.LOAD_FACTS_REPLACE_MONTHS_SQL),
    "load_facts_append": (jobs.load_facts_append, jobs_sql.LOAD_FACTS_APPEND_SQL),
    "next_extract_month": (jobs.next_extract_month, jobs_sql.NEXT_EXTRACT_MONTH_SQL),
    "extract_next_month": (jobs.extract_next_month, jobs_sql.EXTRACT_NEXT_MONTH_SQL),
    "extract_backfill": (jobs.extract_backfill, jobs_sql.EXTRACT_BACKFILL_SQL),
    "late_feed_rows": (jobs.late_feed_rows, jobs_sql.LATE_FEED_ROWS_SQL),
    "feed_month_gaps": (jobs.feed_month_gaps, jobs_sql.FEED_MONTH_GAPS_SQL),
    "read_feed_columns": (jobs.read_feed_columns, jobs_sql.READ_FEED_COLUMNS_SQL),
    "feed_preview": (jobs.feed_preview, jobs_sql.FEED_PREVIEW_SQL),
    "typed_feed": (jobs.typed_feed, jobs_sql.TYPED_FEED_SQL),
    "split_industry_label": (jobs.split_industry_label, jobs_sql.SPLIT_INDUSTRY_LABEL_SQL),
    "pending_landing_files": (jobs.pending_landing_files, jobs_sql.PENDING_LANDING_FILES_SQL),
    "oldest_pending_file": (jobs.oldest_pending_file, jobs_sql.OLDEST_PENDING_FILE_SQL),
    "landing_file_lineage": (jobs.landing_file_lineage, jobs_sql.LANDING_FILE_LINEAGE_SQL),
    "repair_warehouse": (jobs.repair_warehouse_job, jobs_sql.REPAIR_WAREHOUSE_SQL),
    "reconcile_facts_with_feed": (jobs.reconcile_facts_with_feed, jobs_sql.RECONCILE_FACTS_WITH_FEED_SQL),
    "load_file_log": (jobs.load_file_log, jobs_sql.LOAD_FILE_LOG_SQL),
    "star_load_month": (jobs.star_load_month, jobs_sql.STAR_LOAD_MONTH_SQL),
    "star_load_rerun": (jobs.star_load_rerun, jobs_sql.STAR_LOAD_RERUN_SQL),
    "star_backfill": (jobs.star_backfill, jobs_sql.STAR_BACKFILL_SQL),
    "star_load_stream": (jobs.star_load_stream, jobs_sql.STAR_BACKFILL_SQL),
    "star_stream_restart": (jobs.star_stream_restart, jobs_sql.STAR_BACKFILL_SQL),
    "stream_stage_counts": (jobs.stream_stage_counts, jobs_sql.STAGE_ROW_COUNTS_SQL),
    "landing_backlog_by_month": (jobs.landing_backlog_by_month, jobs_sql.LANDING_BACKLOG_BY_MONTH_SQL),
    "month_sales_with_names": (jobs.month_sales_with_names, jobs_sql.MONTH_SALES_WITH_NAMES_SQL),
    "monthly_sales_by_region": (jobs.monthly_sales_by_region, jobs_sql.MONTHLY_SALES_BY_REGION_SQL),
    "year_over_year_growth": (jobs.year_over_year_growth, jobs_sql.YEAR_OVER_YEAR_GROWTH_SQL),
    "month_over_month_change": (jobs.month_over_month_change, jobs_sql.MONTH_OVER_MONTH_CHANGE_SQL),
    "rolling_twelve_month_sales": (jobs.rolling_twelve_month_sales, jobs_sql.ROLLING_TWELVE_MONTH_SALES_SQL),
    "industry_share_of_region": (jobs.industry_share_of_region, jobs_sql.INDUSTRY_SHARE_OF_REGION_SQL),
    "top_industries_per_region": (jobs.top_industries_per_region, jobs_sql.TOP_INDUSTRIES_PER_REGION_SQL),
    "adjusted_vs_unadjusted_gap": (jobs.adjusted_vs_unadjusted_gap, jobs_sql.ADJUSTED_VS_UNADJUSTED_GAP_SQL),
    "region_map_totals": (jobs.region_map_totals, jobs_sql.REGION_MAP_TOTALS_SQL),
    "series_coverage": (jobs.series_coverage, jobs_sql.SERIES_COVERAGE_SQL),
    "latest_value_per_series": (jobs.latest_value_per_series, jobs_sql.LATEST_VALUE_PER_SERIES_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert same(got, want), diff(got, want)
