"""Cleaning rules, joins, upserts and backfill on small hand-built feeds.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators.tables import read_table
from strata.plans import models as M
from strata.plans import warehouse as W
from strata.session import new_run_dir

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _drivers(spark, rows):
    return spark.createDataFrame(rows, "date date, customerid string, monthly_salary double, "
                                       "health_score int, current_debt double, category string")


def test_driver_imputation_and_risk_flag(spark):
    rows = [(D1, "A", None, None, None, None), (D1, "B", 900.0, 99, 5.0, ""),
            (D1, "C", 900.0, 100, 5.0, " "), (D1, "D", 900.0, 101, 5.0, "retail")]
    got = {r.customerid: r for r in M.clean_drivers(_drivers(spark, rows), D1).collect()}
    assert [got[c].healthscore for c in "ABCD"] == [100, 100, 100, 101]
    assert [got[c].isriskycustomer for c in "ABCD"] == [False, True, False, False]
    assert got["A"].monthlysalary == 1500.0 and got["A"].currentdebt == 0.0
    assert [got[c].category for c in "ABCD"] == ["NOT-CLASSIFIED", "NOT-CLASSIFIED", " ", "retail"]


def test_loan_floor_keeps_null(spark):
    loans = spark.createDataFrame(
        [(D1, "A", 12, a, "USD", "ONLINE", 0.1) for a in (None, 999.99, 1000.0, 1000.01, 1001.0)],
        "date date, customerid string, paymentperiod int, loanamount double, currencytype string, "
        "evaluationchannel string, interestrate double")
    got = sorted((r.loanamount for r in M.clean_loans(loans, D1).collect()), key=lambda v: (v is not None, v))
    assert got == [None, 1000.0, 1000.0, 1000.01, 1001.0]


def _feeds(spark, customers, drivers, loans):
    c = spark.createDataFrame(customers, "date date, customerid string, gender string")
    for col in ("firstname", "lastname", "phone", "email", "address"):
        c = c.withColumn(col, c.customerid)
    c = c.withColumn("is_active", c.customerid.isNotNull()).select(*M.CUSTOMER_COLUMNS)
    d = _drivers(spark, drivers)
    lo = spark.createDataFrame(loans, "date date, customerid string, paymentperiod int, loanamount double, "
                                      "currencytype string, evaluationchannel string, interestrate double")
    return W.Feeds(customers=c, drivers=d, loans=lo)


def _sample_feeds(spark):
    customers = [(D1, "A", "Female"), (D1, "B", "Male"), (D2, "A", "Male"), (D3, "C", None),
                 (D3, "C", "Female")]
    drivers = [(d, c, 2000.0, 500, 10.0, "RETAIL") for d in (D1, D2, D3) for c in ("A", "B", "C", "X")]
    loans = [(D1, "A", 12, 5000.0, "USD", "ONLINE", 0.1), (D1, "B", 12, 700.0, "EUR", "BRANCH", 0.2),
             (D1, "Z", 24, 3000.0, "USD", "ONLINE", 0.1),
             (D2, "A", 12, 6000.0, "USD", "ONLINE", 0.1), (D2, "A", 12, 6000.0, "USD", "ONLINE", 0.1),
             (D3, "A", 36, None, "USD", "AGENT", 0.3), (D3, "C", 12, 2500.0, "EUR", "ONLINE", 0.1),
             (D3, "X", 12, 1500.0, "EUR", "ONLINE", 0.1)]
    return _feeds(spark, customers, drivers, loans)


def test_loans_without_driver_drop_and_missing_customer_keeps_null_gender(spark):
    feeds = _sample_feeds(spark)
    got = W.enriched_range(feeds, D1, D3).collect()
    assert not [r for r in got if r.customerid == "Z"]
    x = [r for r in got if r.customerid == "X"]
    assert len(x) == 1 and x[0].gender is None


def test_gender_as_of_each_day(spark):
    feeds = _sample_feeds(spark)
    got = W.enriched_range(feeds, D1, D3).collect()
    by_day = {(r.date, r.customerid): r.gender for r in got}
    assert by_day[(D1, "A")] == "Female"
    assert by_day[(D2, "A")] == "Male"
    c_rows = sorted((r.gender or "") for r in got if r.customerid == "C")
    assert c_rows == ["", "Female"]


def test_backfill_equals_day_by_day_runs(spark):
    feeds = _sample_feeds(spark)
    daily = new_run_dir(spark, "test_daily")
    for day in (D1, D2, D3):
        W.run_day(spark, feeds, day, daily, check=False)
    bulk = new_run_dir(spark, "test_bulk")
    W.backfill(spark, feeds, D1, D3, bulk)
    for table in (W.SILVER_CUSTOMERS, W.SILVER_DRIVERS, W.SILVER_LOANS, W.GOLD_ENRICHED, W.GOLD_AGG):
        a = read_table(spark, f"{daily}/{table}")
        b = read_table(spark, f"{bulk}/{table}").select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_replaying_an_old_day_reverts_its_customers(spark):
    feeds = _sample_feeds(spark)
    wh = new_run_dir(spark, "test_replay")
    for day in (D1, D2, D3):
        W.run_day(spark, feeds, day, wh, check=False)
    W.run_day(spark, feeds, D1, wh, check=False)
    state = {r.customerid: r.gender for r in read_table(spark, f"{wh}/{W.SILVER_CUSTOMERS}").collect()}
    assert state["A"] == "Female"


def test_warehouse_checks_report_the_date_key_conflict(spark):
    feeds = _sample_feeds(spark)
    wh = new_run_dir(spark, "test_checks")
    W.backfill(spark, feeds, D1, D3, wh)
    res = {(r.table_name, r.column_name, r.test): (r.failures, r.status)
           for r in W.warehouse_checks(spark, wh).collect()}
    assert len(res) == 15
    assert res[("daily_customer_drivers", "customerid", "unique")][1] == "fail"
    assert res[("loan_transactions", "loanamount", "between")] == (0, "pass")
    assert spark.read.parquet(f"{wh}/{W.CHECK_RESULTS}").count() == 15


# ------------------------------------------------------------------ upsert

SCHEMA = "date date, k string, p int, v double"
