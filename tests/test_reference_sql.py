"""Every job with a reference query returns exactly the reference rows.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from starforge.plans import jobs
from starforge.streaming import jobs as streaming_jobs
from starforge.plans import reference_sql as ref
from tests.conftest import assert_same_rows, data_dir, duck_for

PAIRS = {
    "silver_customers": ref.SILVER_CUSTOMERS,
    "silver_products": ref.SILVER_PRODUCTS,
    "silver_stores": ref.SILVER_STORES,
    "silver_sales": ref.SILVER_SALES,
    "dedup_rows": ref.DEDUP_ROWS,
    "dedup_keys": ref.DEDUP_KEYS,
    "date_text_parsing": ref.DATE_TEXT_PARSING,
    "silver_rejects": ref.SILVER_REJECTS,
    "surrogate_keys": ref.SURROGATE_KEYS,
    "dim_customer_initial": ref.DIM_CUSTOMER_INITIAL,
    "dim_product": ref.DIM_PRODUCT,
    "dim_store": ref.DIM_STORE,
    "dim_customer_new_keys": ref.DIM_CUSTOMER_NEW_KEYS,
    "fact_sales": ref.FACT_SALES,
    "orphan_sales_report": ref.ORPHAN_SALES_REPORT,
    "scd2_change_status": ref.SCD2_CHANGE_STATUS,
    "scd2_apply_changes": ref.SCD2_APPLY_CHANGES,
    "scd2_replay_idempotent": ref.SCD2_REPLAY_IDEMPOTENT,
    "scd2_current_rows": ref.SCD2_CURRENT_ROWS,
    "scd2_latest_rows": ref.SCD2_LATEST_ROWS,
    "scd2_customer_history": ref.SCD2_CUSTOMER_HISTORY,
    "customer_as_of_date": ref.CUSTOMER_AS_OF_DATE,
    "scd2_integrity_check": ref.SCD2_INTEGRITY_CHECK,
    "change_feed_validation": ref.CHANGE_FEED_VALIDATION,
    "fact_sales_versioned": ref.FACT_SALES_VERSIONED,
    "sales_summary_view": ref.SALES_SUMMARY_VIEW,
    "kpi_overall": ref.KPI_OVERALL,
    "kpi_by_category": ref.KPI_BY_CATEGORY,
    "kpi_by_store_state": ref.KPI_BY_STORE_STATE,
    "kpi_top_customers": ref.KPI_TOP_CUSTOMERS,
    "kpi_by_customer_state": ref.KPI_BY_CUSTOMER_STATE,
    "kpi_monthly_sales": ref.KPI_MONTHLY_SALES,
    "kpi_by_store": ref.KPI_BY_STORE,
    "kpi_by_category_month": ref.KPI_BY_CATEGORY_MONTH,
    "state_store_rollup": ref.STATE_STORE_ROLLUP,
    "customer_lifetime_summary": ref.CUSTOMER_LIFETIME_SUMMARY,
    "running_monthly_total": ref.RUNNING_MONTHLY_TOTAL,
    "category_share": ref.CATEGORY_SHARE,
    "discount_analysis": ref.DISCOUNT_ANALYSIS,
    "late_arrival_report": ref.LATE_ARRIVAL_REPORT,
    "new_vs_returning_monthly": ref.NEW_VS_RETURNING_MONTHLY,
    "category_year_over_year": ref.CATEGORY_YEAR_OVER_YEAR,
    "store_rank_within_state": ref.STORE_RANK_WITHIN_STATE,
    "top_products_per_category": ref.TOP_PRODUCTS_PER_CATEGORY,
    "sales_as_was_vs_as_is": ref.SALES_AS_WAS_VS_AS_IS,
    "duplicate_key_report": ref.DUPLICATE_KEY_REPORT,
    "data_quality_profile": ref.DATA_QUALITY_PROFILE,
    "bronze_snapshot": ref.BRONZE_SNAPSHOT,
    "raw_csv_roundtrip": ref.RAW_CSV_ROUNDTRIP,
    "table_overwrite_append": ref.TABLE_OVERWRITE_APPEND,
    "gold_parquet_export": ref.GOLD_PARQUET_EXPORT,
    "fact_sales_partitioned_write": ref.FACT_SALES_PARTITIONED_WRITE,
    "layer_row_counts": ref.LAYER_ROW_COUNTS,
    "warehouse_full_refresh": ref.WAREHOUSE_FULL_REFRESH,
    "warehouse_incremental_run": ref.WAREHOUSE_INCREMENTAL_RUN,
    "warehouse_restart_after_failure": ref.WAREHOUSE_RESTART_AFTER_FAILURE,
    "fact_sales_upsert": ref.FACT_SALES_UPSERT,
    "scd2_insert_unknown_customers": ref.SCD2_INSERT_UNKNOWN_CUSTOMERS,
    "scd2_late_changes": ref.SCD2_LATE_CHANGES,
    "warehouse_late_changes": ref.WAREHOUSE_LATE_CHANGES,
    "buyers_by_period": ref.BUYERS_BY_PERIOD,
    "monthly_sales_vintages": ref.MONTHLY_SALES_VINTAGES,
    "wholesale_warehouse": ref.WHOLESALE_WAREHOUSE,
    "delivery_order_keys": ref.DELIVERY_ORDER_KEYS,
    "customer_cohort_retention": ref.CUSTOMER_COHORT_RETENTION,
    "products_bought_together": ref.PRODUCTS_BOUGHT_TOGETHER,
    "sales_load_reconciliation": ref.SALES_LOAD_RECONCILIATION,
    "warehouse_second_run_unchanged": ref.WAREHOUSE_SECOND_RUN_UNCHANGED,
    "warehouse_incremental_new_entities": ref.WAREHOUSE_INCREMENTAL_NEW_ENTITIES,
}
STREAMING = {
    "sales_stream_to_silver": ref.SALES_STREAM_TO_SILVER,
    "streaming_daily_sales_late_cutoff": ref.STREAMING_DAILY_SALES_LATE_CUTOFF,
    "streaming_store_state_totals": ref.STREAMING_STORE_STATE_TOTALS,
    "change_feed_stream_scd2": ref.CHANGE_FEED_STREAM_SCD2,
    "late_sales_restatement": ref.LATE_SALES_RESTATEMENT,
    "hourly_load_volume": ref.HOURLY_LOAD_VOLUME,
}

FOLDERS = [name for name in ("sf0.001", "odd") if os.path.isdir(data_dir(name))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference(spark, folder, name):
    source = data_dir(folder)
    got = getattr(jobs, name)(spark, source).collect()
    expected = duck_for(source).execute(PAIRS[name]).fetchall()
    assert_same_rows(got, expected, f"{name} on {folder}")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STREAMING))
def test_streaming_job_matches_reference(spark, folder, name):
    source = data_dir(folder)
    got = getattr(streaming_jobs, name)(spark, source).collect()
    expected = duck_for(source).execute(STREAMING[name]).fetchall()
    assert_same_rows(got, expected, f"{name} on {folder}")
