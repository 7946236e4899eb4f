"""Every job with reference SQL returns the same bag of rows as the SQL."""

import pytest

from strata.plans import accounts, documents, drops, loads, marts, orders, payments, streams
from tests.helpers import assert_same_bag

CASES = {
    "scd2_accounts": (accounts.scd2_accounts, accounts.ACCOUNT_VERSIONS_SQL),
    "scd1_accounts": (accounts.scd1_accounts, accounts.CURRENT_ACCOUNTS_SQL),
    "events_scd2": (accounts.events_scd2, accounts.EVENT_TYPE_VERSIONS_SQL),
    "events_scd1": (accounts.events_scd1, accounts.LATEST_EVENT_TYPE_SQL),
    "scd2_replay_monthly": (accounts.scd2_replay_monthly, accounts.ACCOUNT_VERSIONS_SQL),
    "scd2_as_of": (accounts.scd2_as_of, accounts.ACCOUNTS_AT_2024_06_30_SQL),
    "payments_with_account_version": (accounts.payments_with_account_version, accounts.PAYMENTS_WITH_VERSION_SQL),
    "upsert_payments_by_id": (loads.upsert_payments_by_id, loads.ODS_AFTER_UPSERT_SQL),
    "stream_scd1_accounts": (streams.stream_scd1_accounts, accounts.CURRENT_ACCOUNTS_SQL),
    "land_payments_drop": (loads.land_payments_drop, loads.PAYMENTS_INGESTED_2024_02_29_SQL),
    "land_events_drop": (loads.land_events_drop, loads.ALL_EVENTS_SQL),
    "snapshot_load_payments": (loads.snapshot_load_payments, loads.ODS_AFTER_SNAPSHOT_SQL),
    "period_load_payments": (loads.period_load_payments, loads.ODS_AFTER_PERIOD_LOAD_SQL),
    "period_load_docs": (documents.period_load_docs, documents.DOCS_AFTER_PERIOD_LOAD_SQL),
    "snapshot_load_to_path": (loads.snapshot_load_to_path, loads.ODS_AFTER_SNAPSHOT_SQL),
    "period_load_to_path": (loads.period_load_to_path, loads.ODS_AFTER_PERIOD_LOAD_SQL),
    "snapshot_load_jdbc": (loads.snapshot_load_jdbc, loads.ODS_AFTER_SNAPSHOT_SQL),
    "period_load_jdbc": (loads.period_load_jdbc, loads.ODS_AFTER_PERIOD_LOAD_SQL),
    "ensure_table": (loads.ensure_table_payments, loads.ODS_TABLE_COLUMNS_SQL),
    "monthly_revenue_mart": (loads.monthly_revenue_mart, loads.MONTHLY_REVENUE_OF_ODS_SQL),
    "store_daily_totals": (loads.store_daily_totals, loads.STORE_DAILY_TOTALS_SQL),
    "docs_lines_flat": (documents.docs_lines_flat, documents.DOC_LINES_SQL),
    "docs_dedupe_retries": (documents.docs_dedupe_retries, documents.DOC_COPY_GROUPS_SQL),
    "docs_attr_key_profile": (documents.docs_attr_key_profile, documents.ATTR_KEY_PROFILE_SQL),
    "docs_monthly_basket": (documents.docs_monthly_basket, documents.MONTHLY_BASKET_SQL),
    "monthly_active_accounts": (payments.monthly_active_accounts, payments.MONTHLY_ACTIVE_ACCOUNTS_SQL),
    "top_stores_monthly": (payments.top_stores_monthly, payments.TOP_FIVE_STORES_SQL),
    "account_activity_skew": (payments.account_activity_skew, payments.TOP_THREE_ACCOUNTS_SQL),
    "clean_payments_for_ods": (payments.clean_payments_for_ods, payments.CLEAN_PAYMENTS_SQL),
    "latest_payment_versions": (payments.latest_payment_versions, payments.LATEST_VERSIONS_SQL),
    "late_arrival_report": (payments.late_arrival_report, payments.LATE_ARRIVALS_SQL),
    "period_load_impact": (loads.period_load_impact, loads.PERIOD_LOAD_IMPACT_SQL),
    "duplicate_rows_audit": (payments.duplicate_rows_audit, payments.DUPLICATE_ROWS_BY_MONTH_SQL),
    "reconcile_source_vs_ods": (payments.reconcile_source_vs_ods, payments.SOURCE_VS_ODS_SQL),
    "partition_inventory": (payments.partition_inventory, payments.PARTITION_INVENTORY_SQL),
    "null_profile": (payments.null_profile_payments, payments.NULL_PROFILE_SQL),
    "drop_calendar_gaps": (drops.drop_calendar_gaps, drops.DAYS_WITHOUT_DROP_SQL),
    "daily_drop_to_ods_run": (loads.daily_drop_to_ods_run, loads.ODS_AFTER_PERIOD_LOAD_SQL),
    "migrate_legacy_partition_month": (loads.migrate_legacy_partition_month, loads.ODS_MIGRATED_SQL),
    "restated_orders_monthly": (orders.restated_orders_monthly, orders.RESTATED_ORDERS_MONTHLY_SQL),
    "lineitem_quarter_reload": (orders.lineitem_quarter_reload, orders.LINEITEM_QUARTER_RELOAD_SQL),
    "customer_snapshot_load": (orders.customer_snapshot_load, orders.CUSTOMER_SNAPSHOT_LOAD_SQL),
    "raw_to_mart_monthly_revenue": (loads.raw_to_mart_monthly_revenue, loads.MONTHLY_REVENUE_AFTER_PERIOD_LOAD_SQL),
    "read_collection_window": (documents.read_collection_window, documents.DOCS_OF_JUNE_2024_SQL),
    "read_table_window": (payments.read_table_window, payments.PAYMENTS_OF_MARCH_2024_SQL),
    "filter_window_events": (payments.filter_window_events, payments.EVENTS_IN_WINDOW_SQL),
    "stream_dedupe_payment_versions": (streams.stream_dedupe_payment_versions, streams.DISTINCT_PAYMENT_VERSIONS_SQL),
    "stream_route_late_rows": (streams.stream_route_late_rows, streams.LATE_PAYMENTS_SQL),
    "stamp_load_time": (payments.stamp_load_time_ods, payments.ODS_RESTAMPED_SQL),
    "with_partition_month": (payments.with_partition_month_payments, payments.PAYMENTS_WITH_PARTITION_MONTH_SQL),
    "retained_rows": (payments.retained_rows_ods, payments.ODS_RETAINED_MARCH_TO_MAY_SQL),
    "period_bounds": (payments.period_bounds_batch, payments.BOUNDS_OF_INGEST_DAY_SQL),
    "distinct_rows": (payments.distinct_rows_ods, payments.DISTINCT_ODS_ROWS_SQL),
    "union_by_position": (payments.union_by_position, payments.CODES_BY_POSITION_SQL),
    "union_by_name": (payments.union_by_name, payments.CODES_BY_NAME_SQL),
    "union_distinct": (payments.union_distinct_payments, payments.DISTINCT_ID_STATUS_AMOUNT_SQL),
    "with_month_start": (payments.with_month_start_payments, payments.MONTH_START_OF_PAYMENTS_SQL),
    "with_month_end": (payments.with_month_end_payments, payments.MONTH_END_OF_PAYMENTS_SQL),
    "rows_for_yesterday": (payments.rows_for_yesterday_payments, payments.PAYMENTS_OF_2024_02_29_SQL),
    "rows_for_today": (payments.rows_for_today_payments, payments.PAYMENTS_OF_2024_03_01_SQL),
    "ods_freshness_by_month": (payments.ods_freshness_by_month, payments.ODS_FRESHNESS_SQL),
    "dimension_change_rates": (accounts.dimension_change_rates, accounts.DIMENSION_CHANGE_RATES_SQL),
    "account_activity_mart": (marts.account_activity_mart, marts.ACCOUNT_ACTIVITY_SQL),
    "revenue_as_known_at_close": (marts.revenue_as_known_at_close, marts.REVENUE_AT_CLOSES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, sf001), sf001, sql)
