"""Skew-safe ranking against plain windows, and checks on hand-built rows.

The rows are made up for the tests; one group is deliberately hot.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import checks as C
from strata.operators.ranking import exact_quantiles, rank_within_groups, with_neighbour


def _skewed(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])
        rows.append((g, rnd.randint(0, 500) if i % 17 else None, i))
    return spark.createDataFrame(rows, "g string, v int, id int")


def test_rank_within_groups_matches_row_number(spark):
    df = _skewed(spark)
    got = rank_within_groups(df, ["g"], ["v", "id"], num_slices=7)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), "id")
    want = df.withColumn("_rank", F.row_number().over(w))
    assert got.select("id", "_rank").exceptAll(want.select("id", "_rank")).count() == 0
    assert got.count() == df.count()


@pytest.mark.parametrize("groups", [["g"], []])
def test_neighbours_match_lag_and_lead(spark, groups):
    """Also over many slices, whose edge rows are carried on."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    df = _skewed(spark)
    w = Window.partitionBy(*groups).orderBy("id")
    want = df.withColumn("prev_v", F.lag("v").over(w)).withColumn("next_v", F.lead("v").over(w))
    for merged in ("true", "false"):
        spark.conf.set(setting, merged)
        try:
            got = with_neighbour(df, groups, ["id"], ["v"])
            after = with_neighbour(df, groups, ["id"], ["v"], "next_", following=True)
            assert got.count() == df.count()
            assert got.select("id", "prev_v").exceptAll(want.select("id", "prev_v")).count() == 0
            assert after.select("id", "next_v").exceptAll(want.select("id", "next_v")).count() == 0
        finally:
            spark.conf.set(setting, "true")


def test_exact_quantiles_match_linear_interpolation(spark):
    df = _skewed(spark)
    got = {r.g: (r.p50, r.p90) for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby(pdf.g.fillna("<null>")):
        vals = part.v.dropna().to_numpy()
        key = None if g == "<null>" else g
        assert np.isclose(got[key][0], np.percentile(vals, 50))
        assert np.isclose(got[key][1], np.percentile(vals, 90))


def test_exact_quantiles_over_many_slices(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        df = _skewed(spark).withColumn("v", F.col("v").cast("double"))
        quantiles = {"low": 0.0, "q1": 0.25, "p90": 0.9, "high": 1.0}
        vals = df.toPandas().v.dropna().to_numpy()
        whole = exact_quantiles(df, [], "v", quantiles).first()
        hot = exact_quantiles(df, ["g"], "v", quantiles).where("g = 'hot'").first()
    finally:
        spark.conf.set(setting, "true")
    in_hot = df.where("g = 'hot'").toPandas().v.dropna().to_numpy()
    for name, q in quantiles.items():
        assert np.isclose(whole[name], np.quantile(vals, q)) and np.isclose(hot[name], np.quantile(in_hot, q))


def test_exact_quantiles_all_null_group_is_null(spark):
    df = spark.createDataFrame([("x", None), ("y", 1.0), ("y", 3.0)], "g string, v double")
    got = {r.g: r.q for r in exact_quantiles(df, ["g"], "v", {"q": 0.5}).collect()}
    assert got == {"x": None, "y": 2.0}


ROWS = "idx int, a double, b double, s string, n string"


def _data(spark):
    return spark.createDataFrame([(1, 0.2, 0.8, "x", None), (2, 0.5, 0.5, "X", None),
                                  (3, None, 1.0, "y", None), (4, 0.9, 0.1, None, None)], ROWS)


def test_between_null_passes_and_strict_bounds(spark):
    df = _data(spark)
    assert C.between(df, "a", 0.2, 0.9).count() == 0
    assert sorted(r.idx for r in C.between(df, "a", 0.2, 0.9, strictly=True).collect()) == [1, 4]


def test_in_set_null_fails_but_not_in_set_null_passes(spark):
    df = _data(spark)
    assert sorted(r.idx for r in C.in_set(df, "s", ["x", "y"]).collect()) == [2, 4]
    assert [r.idx for r in C.not_in_set(df, "s", ["x"]).collect()] == [1]


def test_regex_null_fails_match_and_passes_not_match(spark):
    df = _data(spark)
    assert sorted(r.idx for r in C.regex_match(df, "s", "^[a-z]$").collect()) == [2, 4]
    assert sorted(r.idx for r in C.regex_not_match(df, "s", "^[a-z]$").collect()) == [1, 3]
    assert sorted(r.idx for r in C.regex_match(df, "s", "^[a-z]$", flags="i").collect()) == [4]


def test_like_pattern_list_any_and_negative_form(spark):
    df = _data(spark)
    assert [r.idx for r in C.like_pattern_list(df, "s", ["x%", "y%"]).collect()] == [2]
    assert [r.idx for r in C.not_like_pattern_list(df, "s", ["x%", "%"]).collect()] == [1]


def test_unique_within_record_and_pair_checks(spark):
    df = _data(spark)
    assert sorted(r.idx for r in C.unique_within_record(df, ["a", "b"]).collect()) == [2, 3]
    assert sorted(r.idx for r in C.pair_greater(df, "a", "b").collect()) == [1, 2]
    assert [r.idx for r in C.pair_equal(df, "a", "b").collect()] == [1, 4]


def test_aggregate_checks(spark):
    df = _data(spark)
    assert C.mean_between(df, "a", 0.0, 1.0).count() == 0
    assert C.sum_between(df, "a", max_value=1.0).count() == 1
    assert C.distinct_count_compare(df, "s", 3).count() == 0
    assert C.distinct_count_compare(df, "s", 3, ">").count() == 1
    assert C.multicolumn_sum_equal(df, ["a", "b"], 4.0).count() == 0
    assert C.median_between(df, "a", 0.5, 0.5).count() == 0
    assert C.stddev_between(df.where("idx = 1"), "a", 5, 6).count() == 0


def test_at_least_one_and_not_constant(spark):
    got = {r.column_name: r for r in C.at_least_one_and_not_constant(_data(spark)).collect()}
    assert got["n"].at_least_one is False and got["n"].not_constant is True
    assert got["a"].distinct_values == 3


def test_consistent_casing_and_most_common(spark):
    df = _data(spark)
    assert [(r.lower_value, r.spellings) for r in C.consistent_casing(df, "s").collect()] == [("x", 2)]
    top = C.most_common_value_at_rank(df, "s", ["X"], 1).collect()
    assert top[0].value == "X" and top[0].passed is True


def test_mutually_exclusive_ranges(spark):
    d = dt.date
    df = spark.createDataFrame([("s", d(2024, 1, 1), d(2024, 1, 5)), ("s", d(2024, 1, 5), d(2024, 1, 9)),
                                ("s", d(2024, 1, 10), None), ("t", d(2024, 1, 3), d(2024, 1, 2))],
                               "sub string, lo date, hi date")
    allowed = C.mutually_exclusive_ranges(df, "lo", "hi", ["sub"])
    assert sorted((r.sub, str(r.lo)) for r in allowed.collect()) == [("s", "2024-01-10"), ("t", "2024-01-03")]
    strict = C.mutually_exclusive_ranges(df, "lo", "hi", ["sub"], gaps="not_allowed")
    assert ("s", "2024-01-05") in [(r.sub, str(r.lo)) for r in strict.collect()]


def test_sequential_values_and_increasing(spark):
    d = dt.date
    df = spark.createDataFrame([("a", d(2024, 1, 1)), ("a", d(2024, 1, 2)), ("a", d(2024, 1, 2)),
                                ("a", d(2024, 1, 5)), ("b", d(2024, 1, 1))], "g string, day date")
    got = sorted(str(r.day) for r in C.sequential_values(df, "day", 1, "day", ["g"]).collect())
    assert got == ["2024-01-02", "2024-01-05"]
    inc = C.increasing(df, "day", group_by=["g"])
    assert [str(r.day) for r in inc.collect()] == ["2024-01-02"]


def test_equal_expression_tolerance_percent(spark):
    a = spark.createDataFrame([("x", 100.0), ("y", 100.0), ("z", -5.0)], "k string, v double")
    b = spark.createDataFrame([("x", 100.05), ("y", 90.0)], "k string, v double")
    got = C.equal_expression(a, F.sum("v"), b, F.sum("v"), ["k"], tolerance_percent=0.001)
    assert [r.col_1 for r in got.collect()] == ["y"]


def test_date_gaps_and_freshness(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2024, 1, 1),), (d(2024, 1, 2),), (d(2024, 1, 5),)], "day date")
    gaps = sorted(str(r.date_day) for r in C.data_for_every_n_datepart(df, "day").collect())
    assert gaps == ["2024-01-03", "2024-01-04"]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12),)], "t timestamp_ntz")
    assert C.recency(ts, "t", "day", 1, dt.datetime(2024, 1, 2)).first().passed is True
    assert C.recency(ts.limit(0), "t", "day", 1, dt.datetime(2024, 1, 2)).first().passed is True
    assert C.recent_data(ts.limit(0), "t", "day", 1, dt.datetime(2024, 1, 2)).first().passed is False


def test_suite_runs_library_checks_by_name_with_thresholds(spark):
    from strata.operators.suite import Check, run_checks
    df = _data(spark)
    suite = [Check("t", "a", "not_null"),
             Check("t", "s", "consistent_casing", severity="warn"),
             Check("t", "b", "between", {"min_value": 0.5}, warn_if=">0", error_if=">1"),
             Check("t", "a", "unique", where="idx > 1"),
             Check("t", None, "row_count_equal", {"value": 4})]
    got = [(r.test, r.failures, r.status) for r in run_checks({"t": df}, suite).collect()]
    assert got == [("not_null", 1, "fail"), ("consistent_casing", 1, "warn"), ("between", 1, "warn"),
                   ("unique", 0, "pass"), ("row_count_equal", 0, "pass")]


def test_schema_rules(spark):
    t = spark.createDataFrame([(1, "x")], "id int, name string")
    u = spark.createDataFrame([(1,)], "id int")
    schema = C.schema_table({"t": t, "u": u})
    got = sorted((r.column_name, r.issue) for r in C.columns_match_set(schema, "t", ["name", "ID"], True).collect())
    assert got == [("ID", "wrong position"), ("NAME", "wrong position")]
    assert C.columns_match_set(schema, "t", ["name", "id"]).count() == 0
    assert C.column_count_equal_other_table(schema, "t", "u").count() == 1
