"""Quarantined rows, checks taken while writing, and period figures from daily summaries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.operators.suite import run_checks, write_checked
from strata.operators.tables import read_table
from strata.plans import quarantine as Q
from strata.plans import report_jobs
from strata.plans.warehouse import SILVER_LOANS, WAREHOUSE_SUITE
from strata.session import new_run_dir
from strata.sources.feeds import current_load, read_table as read_source


def test_every_row_is_in_silver_or_in_quarantine(spark, data_root):
    root, wh = os.path.join(data_root, "sf0.001"), new_run_dir(spark, "quarantine")
    first = Q.load_checked(spark, root, wh).count()
    assert first > 0 and Q.load_checked(spark, root, wh).count() == first
    for feed, (silver, _, _) in Q.SILVER.items():
        held = read_table(spark, f"{wh}/quarantine/{feed}")
        rows = current_load(read_source(spark, root, feed))
        assert held.count() + read_table(spark, f"{wh}/{silver}").count() == rows.count()
        assert held.drop("failures").exceptAll(rows).count() == 0


def test_checks_while_writing_agree_with_checks_afterwards(spark, data_root):
    loans = Q.SILVER["loan_trx"][2](current_load(read_source(spark, os.path.join(data_root, "sf0.001"), "loan_trx")))
    suite = [c for c in WAREHOUSE_SUITE if c.table == "loan_transactions" and c.test != "unique"]
    table, statuses = write_checked(spark, loans, f"{new_run_dir(spark, 'checked')}/{SILVER_LOANS}", "loan_transactions", suite, "date")
    after = run_checks({"loan_transactions": table}, suite)
    assert sorted(statuses.collect()) == sorted(after.select(*statuses.columns).collect())
    assert {r.status for r in statuses.collect()} == {"pass", "fail"}


def test_period_figures_are_close_to_exact_ones(spark, data_root):
    for scale in ("sf0.001", "sf0.01"):
        root = os.path.join(data_root, scale)
        loans = current_load(read_source(spark, root, "loan_trx")).toPandas()
        got = report_jobs.period_figures_from_daily_summaries(spark, root).toPandas()
        days = loans.date.astype("datetime64[ns]")
        seen = 0
        for name, code in (("week", "W-SUN"), ("month", "M"), ("quarter", "Q")):
            starts = days.dt.to_period(code).dt.start_time.dt.date
            for (start, channel), part in loans.groupby([starts, loans.evaluationChannel.fillna("<none>")]):
                row = got[(got.period == name) & (got.period_start == start) & (got.evaluationchannel.fillna("<none>") == channel)]
                assert len(row) == 1 and row.loans.iloc[0] == len(part)
                exact, amounts = part.customerId.nunique(), part.loanAmount.dropna()
                assert abs(row.customers.iloc[0] - exact) <= max(1, 0.05 * exact)
                median, n = row.median_amount.iloc[0], len(amounts)
                assert (amounts < median).sum() <= n / 2 + 0.02 * n + 1 and (amounts <= median).sum() >= n / 2 - 0.02 * n - 1
                seen += 1
        assert seen == len(got)
