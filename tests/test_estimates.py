"""Estimating jobs stay within their stated error bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from strata.functions.time import month_start
from strata.plans import payments


def test_distinct_accounts_estimate(spark, sf001):
    exact = {r.month: r.n_accounts for r in payments.monthly_active_accounts(spark, sf001).collect()}
    approx = {r.month: r.n_accounts for r in payments.approx_monthly_active_accounts(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= max(0.05 * n, 3)


def test_quantiles_rank_error(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/payment_records.parquet").where("utc_created_dttm IS NOT NULL AND amount IS NOT NULL")
    amounts = {}
    for r in rows.select(month_start("utc_created_dttm").alias("m"), F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.m, []).append(r.a)
    for r in payments.amount_quantiles_monthly(spark, sf001).collect():
        values = sorted(amounts[r.month])
        n = len(values)
        assert r.n_rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in values
            lo_rank = values.index(est) + 1
            hi_rank = n - values[::-1].index(est)
            target = q * n
            assert lo_rank - 0.01 * n - 1 <= target <= hi_rank + 0.01 * n + 1


def test_heavy_accounts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/payment_records.parquet").where("utc_created_dttm IS NOT NULL")
    counts, totals = Counter(), Counter()
    for r in rows.select(month_start("utc_created_dttm").alias("m"), "account_id").collect():
        totals[r.m] += 1
        if r.account_id is not None:
            counts[(r.m, r.account_id)] += 1
    got = {(r.month, r.account_id): r.est_rows for r in payments.approx_heavy_accounts(spark, sf001).collect()}
    for (m, a), c in counts.items():
        if c >= 0.05 * totals[m]:
            assert (m, a) in got
    for (m, a), est in got.items():
        assert counts[(m, a)] >= 0.04 * totals[m]
        assert abs(est - counts[(m, a)]) <= 0.01 * totals[m]


def test_sample_is_reproducible_and_bounded(spark, sf001):
    first = payments.sample_payments_for_audit(spark, sf001)
    again = payments.sample_payments_for_audit(spark, sf001)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    source = spark.read.parquet(f"{sf001}/payment_records.parquet")
    per_month = Counter(r.m for r in source.select(month_start("utc_created_dttm").alias("m")).collect())
    kept = Counter(r.m for r in first.select(month_start("utc_created_dttm").alias("m")).collect())
    for m, n in per_month.items():
        assert abs(kept[m] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    src = Counter(map(tuple, source.collect()))
    assert all(src[row] >= c for row, c in Counter(map(tuple, first.collect())).items())
