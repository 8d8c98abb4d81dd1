"""Calendar golden rows, date arithmetic, URLs, distances, keys and reshaping.

Input rows are small and made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from strata.functions import dates as D
from strata.functions import measures as M
from strata.functions import times as TZ
from strata.functions import url as U
from strata.operators import reshape as R
from strata.plans import calendar as CAL


def test_date_dimension_golden_rows(spark):
    dim = CAL.date_dimension(spark, dt.date(2020, 11, 28), dt.date(2020, 12, 3))
    assert len(dim.columns) == 35
    rows = {r.date_day: r for r in dim.collect()}
    a, b = rows[dt.date(2020, 11, 29)], rows[dt.date(2020, 12, 1)]
    assert (a.day_of_week, a.day_of_year, a.week_of_year, a.iso_week_of_year) == (7, 334, 48, 48)
    assert (a.week_start_date, a.week_end_date) == (dt.date(2020, 11, 29), dt.date(2020, 12, 5))
    assert (a.iso_week_start_date, a.iso_week_end_date) == (dt.date(2020, 11, 23), dt.date(2020, 11, 29))
    assert (b.day_of_week, b.day_of_year, b.iso_week_of_year) == (2, 336, 49)
    assert (b.iso_week_start_date, b.iso_week_end_date) == (dt.date(2020, 11, 30), dt.date(2020, 12, 6))
    assert (b.day_of_week_name, b.day_of_week_name_short, b.month_name_short) == ("Tuesday", "Tue", "Dec")
    assert b.quarter_end_date == dt.date(2020, 12, 31) and b.prior_year_date_day == dt.date(2019, 12, 1)
    assert b.prior_year_over_year_date_day == dt.date(2019, 12, 3)


def test_date_spine_excludes_end_and_series(spark):
    spine = CAL.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10))
    assert spine.count() == 9
    months = CAL.date_spine(spark, "month", dt.date(2018, 1, 31), dt.date(2018, 5, 1)).collect()
    assert [r.date_month for r in months] == [dt.date(2018, 1, 31), dt.date(2018, 2, 28),
                                              dt.date(2018, 3, 31), dt.date(2018, 4, 30)]
    assert [r.generated_number for r in CAL.generate_series(spark, 3).collect()] == [1, 2, 3]
    assert CAL.generate_series(spark, 0).count() == 0


def test_fiscal_calendar_has_53_week_years(spark):
    dim = CAL.date_dimension(spark, dt.date(2015, 1, 1), dt.date(2023, 1, 1))
    fy = CAL.fiscal_year_dates(dim, year_end_month=1)
    weeks = {r.fiscal_year_number: r.w for r in
             fy.groupBy("fiscal_year_number").agg(F.max("fiscal_week_of_year").alias("w")).collect()}
    assert set(weeks.values()) <= {52, 53} and 53 in weeks.values()
    per = CAL.fiscal_periods(dim, year_end_month=1)
    bad = per.where((F.col("fiscal_period_number") < 1) | (F.col("fiscal_period_number") > 12))
    assert bad.count() == 0
    week53 = per.where(F.col("fiscal_week_of_year") == 53).select("fiscal_period_number").distinct().collect()
    assert [r.fiscal_period_number for r in week53] == [12]


def test_datediff_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 12, 31), dt.datetime(2019, 12, 27)),
                                (dt.datetime(2019, 12, 31), dt.datetime(2020, 1, 2)),
                                (dt.datetime(2019, 12, 31), dt.datetime(2020, 1, 6)),
                                (dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = df.select(D.datediff("a", "b", "week").alias("w"), D.datediff("a", "b", "month").alias("m"),
                    D.datediff("a", "b", "hour").alias("h")).collect()
    assert [r.w for r in got] == [-1, 0, 1, 0]
    assert got[3].m == 1 and got[0].h == -96


def test_epoch_and_time_zones(spark):
    df = spark.createDataFrame([(1623076520,)], "e bigint")
    r = df.select(TZ.from_unixtimestamp("e").alias("ts")).select(
        "ts", TZ.convert_timezone("ts", "America/Los_Angeles").alias("la"),
        TZ.to_unixtimestamp("ts").alias("back")).first()
    assert r.ts == dt.datetime(2021, 6, 7, 14, 35, 20) and r.la == dt.datetime(2021, 6, 7, 7, 35, 20)
    assert r.back == 1623076520.0
    rounded = df.select(TZ.from_unixtimestamp("e").alias("ts")).select(
        D.round_timestamp("ts").alias("r")).first().r
    assert rounded == dt.datetime(2021, 6, 8)


def test_relative_periods(spark):
    as_of = dt.date(2024, 3, 20)
    df = spark.range(1).select(D.last_week(as_of).alias("lw"), D.last_month(as_of).alias("lm"),
                               D.n_months_away(2, as_of).alias("m2"), D.last_month_name(False, as_of).alias("n"))
    r = df.first()
    assert (r.lw, r.lm, r.m2, r.n) == (dt.date(2024, 3, 11), dt.date(2024, 2, 1), dt.date(2024, 5, 1), "February")


def test_width_bucket_golden_values(spark):
    df = spark.createDataFrame([(190000.0,), (399999.99,), (400000.0,), (610000.0,)], "v double")
    got = [r.b for r in df.select(M.width_bucket("v", 200000, 600000, 4).alias("b")).collect()]
    assert got == [0, 2, 3, 5]


def test_haversine_golden_values(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    r = df.select(M.haversine_distance("a", "b", "c", "d", "km").alias("km"),
                  M.haversine_distance("a", "b", "c", "d").alias("mi")).first()
    assert round(r.km) == 430 and round(r.mi) == 267


def test_url_parts(spark):
    urls = ["https://www.example.com/path/to/page?id=1&uid=2#top", "example.com:8080?size=10",
            "android-app://com.example.app/open", "http://host.only", "https://host/p#frag?v="]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [tuple(r) for r in U.add_url_parts(df, "url", ["id", "size", "v"]).drop("url").collect()]
    assert got[0] == ("www.example.com", "path/to/page", "1", None, None)
    assert got[1] == ("example.com:8080", "", None, "10", None)
    assert got[2][:2] == ("com.example.app", "open")
    assert got[3][:2] == ("host.only", "host.only")
    assert got[4][1] == "p#frag" and got[4][4] is None


def test_surrogate_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([("a", None, "c"), ("a", "", "c")], "x string, y string, z string")
    keys = [r.surrogate_key for r in R.surrogate_key(df, ["x", "y", "z"]).collect()]
    assert keys == [hashlib.md5(b"a--c").hexdigest()] * 2


def test_pivot_fills_absent_cells(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red")], "size string, color string")
    got = {r["size"]: (r.red, r.blue) for r in R.pivot(df, ["size"], "color", ["red", "blue"]).collect()}
    assert got == {"S": (1, 1), "M": (1, 0)}


def test_unpivot_keeps_nulls_and_text_booleans(spark):
    df = spark.createDataFrame([(1, None, True, "x")], "id int, a double, flag boolean, drop_me string")
    got = {r.field_name: r.value for r in R.unpivot(df, exclude=["ID"], remove=["DROP_ME"]).collect()}
    assert got == {"a": None, "flag": "true"}


def test_union_relations_first_type_wins(spark):
    a = spark.createDataFrame([(1, "n", "7")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "green", 3)], "id int, favorite_color string, favorite_number int")
    u = R.union_relations({"a": a, "b": b})
    assert u.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(u.dtypes)["favorite_number"] == "string"
    assert sorted(r.favorite_number for r in u.collect()) == ["3", "7"]


def test_set_operations_treat_nulls_as_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None)], "k int, v string")
    assert [tuple(r) for r in R.except_distinct(a, b).collect()] == [(2, "x")]
    assert [tuple(r) for r in R.intersect_distinct(a, b).collect()] == [(1, None)]


def test_column_values_ranks_nulls_last_on_ties(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",), ("b",)], "c string")
    got = [(r.rank_no, r.c, r.row_count) for r in R.column_values(df, "c").collect()]
    assert got == [(1, "b", 2), (2, "a", 1), (3, None, 1)]


def test_prefix_union_and_column_nullcheck(spark):
    a = spark.createDataFrame([(1, "")], "id int, s string")
    b = spark.createDataFrame([(2, "x")], "id int, s string")
    a.createOrReplaceTempView("events_2024_01")
    b.createOrReplaceTempView("events_2024_02")
    spark.createDataFrame([(3, "y")], "id int, s string").createOrReplaceTempView("eventsx")
    u = R.relations_by_prefix(spark, "EVENTS_", exclude="%02")
    assert [(r._source_relation, r.id) for r in u.collect()] == [("events_2024_01", 1)]
    assert R.nullcheck(a, ["S"]).first().s is None


def test_group_quantile_window_form_and_default_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0)], "g string, v double")
    got = sorted((r.g or "", r.v, r.quantile) for r in R.with_group_quantile(df, ["g"], "v", 0.5).collect())
    assert got == [("", 5.0, 5.0), ("a", 1.0, 2.0), ("a", 3.0, 2.0)]
    empty = spark.createDataFrame([], "c string")
    vals = R.column_values(empty, "c", default=["n/a"]).collect()
    assert [(r.c, r.row_count) for r in vals] == [("n/a", 0)]
    assert df.select(R.hash_value("g").alias("h")).collect()[2].h is None


def test_now_in_zone_is_a_wall_clock(spark):
    r = spark.range(1).select(D.now("America/Los_Angeles", dt.datetime(2021, 6, 7, 14, 35, 20)).alias("t")).first()
    assert r.t == dt.datetime(2021, 6, 7, 7, 35, 20)
