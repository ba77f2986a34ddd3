"""Each job with reference SQL returns the same rows as DuckDB over the same tables.

Run on the sf0.01 tables and on the small odd tables (NULLs, repeated rows and
repeated keys).
"""

import os

import pytest

from ledgerlake.plans import (
    account_history,
    checks,
    identities,
    invoices,
    landing,
    loads,
    order_feed,
    order_files,
    order_rejects,
    order_status,
    weather,
)
from tests.compare import assert_same

JOBS = {
    "top_customers": (invoices.top_customers, invoices.TOP_CUSTOMERS_SQL),
    "biggest_customer": (invoices.biggest_customer, invoices.BIGGEST_CUSTOMER_SQL),
    "customer_revenue_segments": (invoices.customer_revenue_segments, invoices.CUSTOMER_REVENUE_SEGMENTS_SQL),
    "customer_rank_in_city": (invoices.customer_rank_in_city, invoices.CUSTOMER_RANK_IN_CITY_SQL),
    "top_customers_per_rep": (invoices.top_customers_per_rep, invoices.TOP_CUSTOMERS_PER_REP_SQL),
    "revenue_by_rep": (invoices.revenue_by_rep, invoices.REVENUE_BY_REP_SQL),
    "rep_city_list": (invoices.rep_city_list, invoices.REP_CITY_LIST_SQL),
    "accounts_latest_snapshot": (invoices.accounts_latest_snapshot, invoices.ACCOUNTS_LATEST_SNAPSHOT_SQL),
    "customer_directory_page": (invoices.customer_directory_page, invoices.CUSTOMER_DIRECTORY_PAGE_SQL),
    "revenue_by_city": (invoices.revenue_by_city, invoices.REVENUE_BY_CITY_SQL),
    "revenue_by_category": (invoices.revenue_by_category, invoices.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_month": (invoices.revenue_by_month, invoices.REVENUE_BY_MONTH_SQL),
    "best_month_per_customer": (invoices.best_month_per_customer, invoices.BEST_MONTH_PER_CUSTOMER_SQL),
    "best_product_per_category": (invoices.best_product_per_category, invoices.BEST_PRODUCT_PER_CATEGORY_SQL),
    "invoice_line_amounts": (invoices.invoice_line_amounts, invoices.INVOICE_LINE_AMOUNTS_SQL),
    "invoice_total_mismatch": (invoices.invoice_total_mismatch, invoices.INVOICE_TOTAL_MISMATCH_SQL),
    "calendar_dimension": (invoices.calendar_dimension, invoices.CALENDAR_DIMENSION_SQL),
    "daily_invoice_counts_filled": (invoices.daily_invoice_counts_filled, invoices.DAILY_INVOICE_COUNTS_FILLED_SQL),
    "monthly_revenue_change": (invoices.monthly_revenue_change, invoices.MONTHLY_REVENUE_CHANGE_SQL),
    "daily_revenue_change": (invoices.daily_revenue_change, invoices.DAILY_REVENUE_CHANGE_SQL),
    "monthly_revenue_recon": (invoices.monthly_revenue_recon, invoices.MONTHLY_REVENUE_RECON_SQL),
    "order_amount_quarantine": (order_feed.amount_quarantine, order_feed.AMOUNT_QUARANTINE_SQL),
    "order_standardise": (order_feed.standardise, order_feed.STANDARDISE_SQL),
    "order_amount_category": (order_feed.amount_category, order_feed.AMOUNT_CATEGORY_SQL),
    "order_null_profile": (order_feed.null_profile, order_feed.NULL_PROFILE_SQL),
    "order_conflicting_keys": (order_feed.order_conflicting_keys, order_feed.CONFLICTING_KEYS_SQL),
    "amount_fill_impact": (order_feed.fill_impact, order_feed.FILL_IMPACT_SQL),
    "customer_order_totals": (order_feed.customer_totals, order_feed.CUSTOMER_TOTALS_SQL),
    "order_key_skew_profile": (order_feed.key_skew_profile, order_feed.KEY_SKEW_PROFILE_SQL),
    "distinct_customers_per_month": (order_feed.distinct_customers_per_month, order_feed.DISTINCT_CUSTOMERS_PER_MONTH_SQL),
    "orphan_order_customers": (order_feed.orphan_customers, order_feed.ORPHAN_CUSTOMERS_SQL),
    "order_account_join_recon": (order_feed.account_join_recon, order_feed.ACCOUNT_JOIN_RECON_SQL),
    "order_key_overlap": (order_feed.key_overlap, order_feed.KEY_OVERLAP_SQL),
    "order_split_reconciliation": (order_feed.split_reconciliation, order_feed.SPLIT_RECONCILIATION_SQL),
    "revenue_by_status_class": (order_feed.status_class_revenue, order_feed.STATUS_CLASS_REVENUE_SQL),
    "customer_order_neighbours": (order_feed.customer_order_neighbours, order_feed.CUSTOMER_ORDER_NEIGHBOURS_SQL),
    "order_amount_ranks": (order_feed.amount_ranks, order_feed.AMOUNT_RANKS_SQL),
    "top_orders_per_country": (order_feed.top_orders_per_country, order_feed.TOP_ORDERS_PER_COUNTRY_SQL),
    "latest_orders_per_customer": (order_feed.latest_orders_per_customer, order_feed.LATEST_ORDERS_PER_CUSTOMER_SQL),
    "amount_band_counts": (order_feed.amount_band_counts, order_feed.AMOUNT_BAND_COUNTS_SQL),
    "orders_in_period": (order_feed.orders_in_period, order_feed.ORDERS_IN_PERIOD_SQL),
    "labels_by_python": (order_feed.labels_by_python, order_feed.LABELS_BY_PYTHON_SQL),
    "suspected_retries": (order_feed.suspected_retries, order_feed.SUSPECTED_RETRIES_SQL),
    "order_coverage": (order_feed.order_coverage, order_feed.ORDER_COVERAGE_SQL),
    "account_join_ways": (order_feed.account_join_ways, order_feed.ACCOUNT_JOIN_WAYS_SQL),
    "accounts_outside": (invoices.accounts_outside, invoices.ACCOUNTS_OUTSIDE_SQL),
    "cohort_retention": (invoices.cohort_retention, invoices.COHORT_RETENTION_SQL),
    "orders_csv_export": (order_files.csv_export, order_feed.CSV_EXPORT_SQL),
    "orders_partitioned_archive": (order_files.partitioned_archive, order_files.ARCHIVE_SQL),
    "order_key_lookups": (order_files.key_lookups, order_files.KEY_LOOKUPS_SQL),
    "late_rows_behind_mark": (order_files.late_rows_behind_mark, order_files.LATE_ROWS_SQL),
    "daily_sales_report": (order_files.daily_sales_report, order_files.DAILY_SALES_SQL),
    "order_feed_quality_checks": (checks.order_feed_checks, checks.ORDER_FEED_CHECKS_SQL),
    "account_quality_checks": (checks.account_checks, checks.ACCOUNT_CHECKS_SQL),
    "reference_integrity_checks": (checks.reference_checks, checks.REFERENCE_CHECKS_SQL),
    "account_key_guard": (checks.account_key_guard, checks.ACCOUNT_KEY_GUARD_SQL),
    "orders_incremental_ingest": (loads.orders_incremental_ingest, loads.ORDERS_INCREMENTAL_INGEST_SQL),
    "invoices_incremental_load": (loads.invoices_incremental_load, loads.INVOICES_INCREMENTAL_LOAD_SQL),
    "orders_insert_only_load": (loads.orders_insert_only_load, loads.ORDERS_INSERT_ONLY_LOAD_SQL),
    "orders_clean_merge": (loads.orders_clean_merge, loads.ORDERS_CLEAN_MERGE_SQL),
    "orders_merge_versioned": (loads.orders_merge_versioned, loads.ORDERS_MERGE_VERSIONED_SQL),
    "weather_lake_refresh": (weather.weather_lake_refresh, weather.WEATHER_LAKE_REFRESH_SQL),
    "weather_yearly": (weather.weather_yearly, weather.WEATHER_YEARLY_SQL),
    "weather_moving_average": (weather.weather_moving_average, weather.WEATHER_MOVING_AVERAGE_SQL),
    "weather_day_over_day": (weather.weather_day_over_day, weather.WEATHER_DAY_OVER_DAY_SQL),
    "weather_type_frequency": (weather.weather_type_frequency, weather.WEATHER_TYPE_FREQUENCY_SQL),
    "order_status_latest": (order_status.order_status_latest, order_status.ORDER_STATUS_LATEST_SQL),
    "latest_status_check": (order_status.latest_status_check, order_status.LATEST_STATUS_CHECK_SQL),
    "order_status_transitions": (order_status.order_status_transitions, order_status.ORDER_STATUS_TRANSITIONS_SQL),
    "order_stage_counts": (order_status.order_stage_counts, order_status.ORDER_STAGE_COUNTS_SQL),
    "order_status_history": (order_status.order_status_history, order_status.ORDER_STATUS_HISTORY_SQL),
    "order_backlog_daily": (order_status.backlog_daily, order_status.BACKLOG_DAILY_SQL),
    "order_delivery_times": (order_status.delivery_times, order_status.DELIVERY_TIMES_SQL),
    "landing_day_alerts": (checks.landing_day_alerts, checks.LANDING_DAY_ALERTS_SQL),
    "order_rejects_reload": (order_rejects.order_rejects_reload, order_rejects.ORDER_REJECTS_RELOAD_SQL),
    "invoices_account_at_sale": (account_history.invoices_account_at_sale, account_history.INVOICES_ACCOUNT_AT_SALE_SQL),
    "customer_identity_groups": (identities.identity_groups, identities.IDENTITY_GROUPS_SQL),
    "products_together": (invoices.products_together, invoices.PRODUCTS_TOGETHER_SQL),
    "sales_star": (invoices.sales_star, invoices.SALES_STAR_SQL),
    "layout_lookups": (order_files.layout_lookups, order_files.LAYOUT_LOOKUPS_SQL),
    "orders_clean_full_refresh": (landing.orders_clean_full_refresh, landing.ORDERS_CLEAN_FULL_REFRESH_SQL),
    "jsonl_drops_permissive_read": (landing.jsonl_drops_permissive_read, landing.JSONL_DROPS_PERMISSIVE_READ_SQL),
    "api_users_export": (landing.api_users_export, landing.API_USERS_EXPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = JOBS[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd), odd, sql)
