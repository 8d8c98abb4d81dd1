"""Alerts on missing risk drivers, erasure of customers, and figures as of a past day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.operators.checks import equality
from strata.operators.tables import current_version, read_table, superseded_folders
from strata.plans.borrowers import next_month_borrowers
from strata.plans.erasure import FEED_TABLES, erase_customers, land_rows
from strata.session import new_run_dir, path_exists
from strata.sources.feeds import landing_schema, read_table as read_source
from strata.streaming.alerts import closing_mark, judge_due_loans, loans_without_drivers, raise_alerts

NOON = dt.datetime(2024, 3, 1, 12)
DAY, HOUR, TICK = dt.timedelta(days=1), dt.timedelta(hours=1), dt.timedelta(microseconds=1)


def feed_rows(spark, feed, rows):
    """Feed rows from (record id, customer, date, emission); other columns are NULL."""
    schema = landing_schema(feed)
    values = [{"record_id": r, "customerId": c, "date": d, "emitted_at": at, "source_file": f"{feed}_{d}.csv"} for r, c, d, at in rows]
    return spark.createDataFrame([tuple(v.get(name) for name in schema.names) for v in values], schema)


@pytest.mark.parametrize("emitted,covered", [
    (NOON + DAY, True), (NOON + DAY + TICK, False), (NOON - 30 * DAY, True), (NOON - 30 * DAY - TICK, False)])
def test_both_ends_of_the_waiting_time_count(spark, emitted, covered):
    loans = feed_rows(spark, "loan_trx", [("l1", "a", NOON.date(), NOON)] * 2)
    drivers = feed_rows(spark, "customer_drivers", [("d1", "a", NOON.date(), emitted), ("d2", "A", NOON.date(), NOON)])
    alerts = loans_without_drivers(loans, drivers).collect()
    assert [(a.record_id, a.alert_at) for a in alerts] == ([] if covered else [("l1", NOON + DAY)])


def test_alerts_survive_restarts_and_are_not_withdrawn(spark):
    run, day = new_run_dir(spark, "test_alerts"), NOON.date()

    def land(loans, drivers, mark=None):
        for feed, rows in (("loan_trx", loans), ("customer_drivers", drivers)):
            landed = feed_rows(spark, feed, rows)
            if mark:
                landed = landed.unionByName(closing_mark(spark, feed, F.lit(mark.isoformat(" "))))
            landed.write.mode("append").parquet(f"{run}/{feed}")
        alerts = raise_alerts(spark, f"{run}/loan_trx", f"{run}/customer_drivers", f"{run}/alerts", f"{run}/checkpoint")
        return sorted(a.record_id for a in alerts.collect())

    assert land([("l1", "a", day, NOON), ("l2", "b", day, NOON)], [("d0", "z", day, NOON)]) == []
    # The driver line of b is in time, that of a comes after the alert.
    assert land([("l3", "c", day, NOON + 30 * HOUR)], [("d1", "b", day, NOON + 20 * HOUR), ("d2", "z", day, NOON + 30 * HOUR)]) == ["l1"]
    assert land([], [("d3", "a", day, NOON + 31 * HOUR)], mark=NOON + 5 * DAY) == ["l1", "l3"]
    assert land([], []) == ["l1", "l3"]


def test_waiting_rows_are_kept_in_a_table_until_they_no_longer_matter(spark):
    run, day = new_run_dir(spark, "test_waiting"), NOON.date()

    def land(at):
        for feed in ("loan_trx", "customer_drivers"):
            # The driver rows belong to another customer.
            feed_rows(spark, feed, [(f"{feed} {at}", feed, day, at)]).write.mode("append").parquet(f"{run}/{feed}")
        raise_alerts(spark, f"{run}/loan_trx", f"{run}/customer_drivers", f"{run}/alerts", f"{run}/checkpoint")
        return sorted(str(r.day) for r in read_table(spark, f"{run}/alerts__recent").select("day").distinct().collect())

    assert land(NOON) == ["2024-03-01"]
    assert land(NOON + 20 * DAY) == ["2024-03-01", "2024-03-21"]
    assert land(NOON + 40 * DAY) == ["2024-03-21", "2024-04-10"]
    assert not path_exists(spark, f"{run}/checkpoint/state")
    # A micro-batch that comes again after a stop changes nothing.
    before = sorted(read_table(spark, f"{run}/alerts").collect(), key=str)
    judge_due_loans(spark, read_table(spark, f"{run}/alerts__recent").drop("day"), f"{run}/alerts")
    assert sorted(read_table(spark, f"{run}/alerts").collect(), key=str) == before


def test_erased_customers_stay_away_and_other_days_are_not_rewritten(spark):
    warehouse = new_run_dir(spark, "test_erasure")
    monday, tuesday = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    loans = feed_rows(spark, "loan_trx", [("1", "cus1 ", monday, NOON), ("2", "CUS2", monday, NOON), ("3", "CUS2", tuesday, NOON),
                                          ("4", "CUS11", tuesday, NOON)])
    land_rows(spark, loans, warehouse, "loan_trx")
    path = f"{warehouse}/{FEED_TABLES['loan_trx']}"
    before = set(current_version(spark, path).folders)
    requests = spark.createDataFrame([("CUS1",), (" Cus1",), (None,)], "customerId string")
    report = {(r.date, r.rows_erased, r.rows_left) for r in erase_customers(spark, requests, warehouse).collect()}
    assert report == {(monday, 1, 1), (tuesday, 0, 2)}
    after = set(current_version(spark, path).folders)
    assert {f.split("/")[0] for f in before - after} == {f"date={monday}"}
    assert len(superseded_folders(spark, path)) == 1
    land_rows(spark, loans, warehouse, "loan_trx")
    assert sorted(r.record_id for r in read_table(spark, path).collect()) == ["2", "2", "3", "3", "4", "4"]
    assert {r.rows_erased for r in erase_customers(spark, requests, warehouse).collect()} == {0}


def test_borrower_scores_rank_customers_and_ignore_later_rows(spark, data_root, tmp_path):
    root, today = os.path.join(data_root, "sf0.01"), dt.date(2024, 2, 29)
    scores = {r.customerid: r.score for r in next_month_borrowers(spark, root, today).collect()}
    for feed in ("customer_cdc", "customer_drivers", "loan_trx"):
        rows = read_source(spark, root, feed)
        # Later rows stay as such, but belong to somebody else.
        later = F.when(F.col("date") > F.lit(today), F.lit("nobody")).otherwise(F.col("customerId"))
        rows.withColumn("customerId", later).write.parquet(str(tmp_path / f"{feed}.parquet"))
    changed = {r.customerid: r.score for r in next_month_borrowers(spark, str(tmp_path), today).collect()}
    assert changed == pytest.approx(scores, abs=1e-6)
    march = read_source(spark, root, "loan_trx").where("date BETWEEN '2024-03-01' AND '2024-03-31'").select("customerId").distinct()
    borrowers = {r.customerId for r in march.collect()}
    yes, no = [[s for c, s in scores.items() if (c in borrowers) == kind] for kind in (True, False)]
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) >= 0.75 * len(yes) * len(no)


def test_tables_compared_in_parts_give_the_same_difference(spark):
    a = spark.range(500).select("id", F.when(F.col("id") % 7 > 0, F.col("id")).alias("v"))
    b = a.where("id <> 3").unionByName(spark.createDataFrame([(3, None), (900, None), (5, 5)], a.schema))
    found = {tuple(r) for r in equality(a, b, parts=64).collect()}
    assert found == {("a_minus_b", 3, 3), ("b_minus_a", 3, None), ("b_minus_a", 900, None)} == {tuple(r) for r in equality(a, b).collect()}
