"""Hand-built cases for upserts, period loads, calendars, URLs and checks."""

from __future__ import annotations

import datetime as dt
import os


from strata.functions import url as U
from strata.operators import checks as C
from strata.operators.periods import insert_by_period
from strata.plans import calendar as CAL
from strata.plans import models as M

D = dt.date


def test_period_load_passes_over_a_long_gap(spark, tmp_path):
    rows = [(1, dt.datetime(2024, 1, 2)), (2, dt.datetime(2024, 3, 5))]
    source = spark.createDataFrame(rows, "id int, at timestamp_ntz")
    for _ in range(2):
        got = insert_by_period(spark, source, str(tmp_path / "t"), "at", dt.datetime(2024, 1, 1),
                               dt.datetime(2024, 4, 1), "week", max_slices=1)
    assert sorted(r.id for r in got.collect()) == [1, 2]


def test_enriched_loans_meet_customers_in_one_join(spark):
    day = D(2024, 1, 5)
    customers = spark.createDataFrame([("a", D(2024, 1, 1), "Female"), ("a", D(2024, 1, 9), "Male")],
                                      "customerid string, date date, gender string")
    line = (1500.0, 200, 1.0, "SME", False)
    drivers = spark.createDataFrame([(day, "a", *line), (day, "b", *line)], "date date, customerid string, monthlysalary double,"
                                    "healthscore int, currentdebt double, category string, isriskycustomer boolean")
    loans = spark.createDataFrame([(day, c, 12, 1000.0, "USD", "ONLINE", 0.1) for c in ("a", "a", "b", "c")],
                                  "date date, customerid string, paymentperiod int, loanamount double, currencytype string,"
                                  "evaluationchannel string, interestrate double")
    got = M.enrich_loans(loans, M.drivers_with_gender(customers, drivers))
    assert sorted((r.customerid, r.gender or "") for r in got.collect()) == [("a", "Female"), ("a", "Female"), ("b", "")]


def test_fiscal_year_closes_with_the_week_nearest_to_month_end(spark):
    days = CAL.date_spine(spark, "day", D(2016, 1, 1), D(2024, 12, 31))
    rows = {r.date_day: r for r in CAL.fiscal_year_dates(days, 1, 7).collect()}
    for day, r in rows.items():
        end = r.fiscal_year_end_date
        near = min((D(end.year, 1, 31) + dt.timedelta(k) for k in range(-3, 4)), key=lambda x: x.isoweekday() != 6)
        assert end == near and r.fiscal_year_start_date <= day <= end and r.week_start_date.isoweekday() == 7
        assert r.fiscal_week_of_year == (day - r.fiscal_year_start_date).days // 7 + 1


def test_url_parts(spark):
    urls = ["host.com?next=/a/b", "https://h:80/p/q?v=1v=2&size=", "http://h/x#f", "h.com"]
    got = (spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string").orderBy("i")
           .select(U.url_host("u"), U.url_path("u"), U.url_parameter("u", "v"), U.url_parameter("u", "size")).collect())
    assert [tuple(r) for r in got] == [("host.com", "", None, None), ("h:80", "p/q", "1v=2", None), ("h", "x#f", None, None),
                                       ("h.com", "h.com", None, None)]


def test_gaps_count_in_their_date_part(spark):
    months = spark.createDataFrame([(D(2024, m, 3),) for m in (1, 2, 6, 9)], "day date")
    gaps = C.data_for_every_n_datepart(months, "day", "month", interval=2).collect()
    assert sorted(r.date_month for r in gaps) == [D(2024, 3, 1), D(2024, 7, 1)]
    hours = spark.createDataFrame([(dt.datetime(2024, 1, 1, h, 20),) for h in (1, 2, 4)], "at timestamp_ntz")
    assert [r.date_hour for r in C.data_for_every_n_datepart(hours, "at", "hour").collect()] == [dt.datetime(2024, 1, 1, 3)]


def test_only_the_last_range_has_no_successor(spark):
    # A NULL bound sorts last, so the range before it has a successor that it cannot be compared with.
    rows = [("a", 1, 2), ("a", 2, 3), ("b", None, 1), ("b", 1, 2)]
    got = C.mutually_exclusive_ranges(spark.createDataFrame(rows, "k string, lo int, hi int"), "lo", "hi", ["k"], "not_allowed")
    assert {(r.k, r.lo) for r in got.select("k", "lo").collect()} == {("b", None), ("b", 1)}


def test_unpivoted_numbers_have_no_exponent(spark):
    from strata.operators.reshape import unpivot

    numbers = [12345678.9, 1e7, 1.25e-9, 0.00012, 1234.5, -2.5e9, 0.0, None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "i int, n double")
    got = [r.value for r in unpivot(df, exclude=["i"]).orderBy("i").collect()]
    assert got == ["12345678.9", "10000000.0", "0.00000000125", "0.00012", "1234.5", "-2500000000.0", "0.0", None]
