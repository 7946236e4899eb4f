"""Jobs over the small tables with NULLs, repeated rows and repeated keys."""

import pytest

from strata.operators.window import filter_window
from strata.plans import accounts, documents, loads, payments
from tests.conftest import data_root
from tests.helpers import assert_same_bag

CASES = [
    (accounts.scd2_accounts, accounts.ACCOUNT_VERSIONS_SQL),
    (accounts.events_scd2, accounts.EVENT_TYPE_VERSIONS_SQL),
    (accounts.events_scd1, accounts.LATEST_EVENT_TYPE_SQL),
    (accounts.payments_with_account_version, accounts.PAYMENTS_WITH_VERSION_SQL),
    (loads.period_load_payments, loads.ODS_AFTER_PERIOD_LOAD_SQL),
    (documents.docs_monthly_basket, documents.MONTHLY_BASKET_SQL),
    (payments.duplicate_rows_audit, payments.DUPLICATE_ROWS_BY_MONTH_SQL),
    (payments.top_stores_monthly, payments.TOP_FIVE_STORES_SQL),
    (payments.clean_payments_for_ods, payments.CLEAN_PAYMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, job, sql):
    odd = f"{data_root()}/odd"
    assert_same_bag(job(spark, odd), odd, sql)


def test_odd_upsert_keeps_one_row_per_id(spark):
    odd = f"{data_root()}/odd"
    out = loads.upsert_payments_by_id(spark, odd)
    batch = filter_window(
        spark.read.parquet(f"{odd}/payment_records.parquet"), "2024-10-01", "2024-10-31", column="ingested_at"
    )
    ids = spark.read.parquet(f"{odd}/ods_payments.parquet").select("id").union(batch.select("id")).distinct()
    assert out.count() == out.select("id").distinct().count() == ids.count()
