"""Jobs with no reference SQL, checked against brute-force computations in pandas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from strata.plans import check_jobs, enrich_jobs, reshape_jobs


def _loans(data_root, scale):
    return pd.read_parquet(os.path.join(data_root, scale, "loan_trx.parquet"))


def test_approximate_percentiles_stay_within_the_rank_bound(spark, data_root):
    for scale in ("sf0.01", "odd"):
        got = reshape_jobs.approximate_percentiles(spark, os.path.join(data_root, scale)).toPandas()
        loans = _loans(data_root, scale)
        for _, row in got.iterrows():
            key = row.evaluationChannel
            part = loans[loans.evaluationChannel.isna()] if key is None else loans[loans.evaluationChannel == key]
            vals = np.sort(part.loanAmount.dropna().to_numpy())
            n = len(vals)
            for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
                target = math.ceil(q * n)
                lo = np.searchsorted(vals, row[col], "left") + 1
                hi = np.searchsorted(vals, row[col], "right")
                assert lo <= hi, "value not in the group"
                assert min(abs(r - target) for r in (lo, hi)) <= 0.001 * n or lo <= target <= hi


def test_audit_schemas_finds_only_the_wide_driver_table(spark, data_root):
    got = check_jobs.audit_schemas(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [(r.table_name, r.rule) for r in got] == [
        ("customer_drivers", "expect_table_column_count_to_be_between")]


def test_feed_suite_failures_match_pandas(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r.table_name, r.column_name, r.test): (r.failures, r.status)
           for r in check_jobs.run_check_suite(spark, root).collect()}
    cdc = pd.read_parquet(os.path.join(root, "customer_cdc.parquet"))
    drv = pd.read_parquet(os.path.join(root, "customer_drivers.parquet"))
    loans = pd.read_parquet(os.path.join(root, "loan_trx.parquet"))
    assert got[("customer_cdc", "customerId", "not_null")] == (cdc.customerId.isna().sum(), "pass")
    dup = (cdc.record_id.dropna().value_counts() > 1).sum()
    assert got[("customer_cdc", "record_id", "unique")][0] == dup
    bad_gender = (~cdc.gender.isin(["Female", "Male"])).sum()
    status = "fail" if bad_gender > 1000 else "warn" if bad_gender > 0 else "pass"
    assert got[("customer_cdc", "gender", "in_set")] == (bad_gender, status)
    low = loans[loans.paymentPeriod.notna()]
    assert got[("loan_trx", "loanAmount", "between")][0] == (low.loanAmount < 1000).sum()
    salary = drv.monthly_salary.dropna()
    assert got[("customer_drivers", "monthly_salary", "between")][0] == ((salary < 600) | (salary > 150000)).sum()


def test_date_dimension_covers_every_loan_day(spark, data_root):
    dim = enrich_jobs.date_dimension(spark, os.path.join(data_root, "sf0.01")).toPandas()
    days = pd.to_datetime(_loans(data_root, "sf0.01").date).dt.date.unique()
    assert set(days) <= set(dim.date_day) and len(dim.columns) == 35
