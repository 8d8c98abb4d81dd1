"""Data-quality checks that return their violations as DataFrames.

Shared rules:

* ``row_condition`` filters the table first (as its own filter).
* A violation is ``NOT predicate``; a NULL predicate passes unless a check
  says otherwise.
* Bounds are inclusive unless ``strictly``; either bound may be omitted but
  not both.
* Aggregate checks take ``group_by`` and evaluate the aggregate per group.

Every check is a lazy plan; nothing is collected. Row-level checks are one
filter over a scan; aggregate checks are one partial/final aggregation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.ranking import exact_quantiles, with_neighbour


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _filtered(df: DataFrame, row_condition) -> DataFrame:
    if row_condition is None:
        return df
    cond = F.expr(row_condition) if isinstance(row_condition, str) else row_condition
    return df.where(cond)


def fails(predicate: Column) -> Column:
    """Violation test: the predicate is false (NULL passes)."""
    return ~F.coalesce(predicate, F.lit(True))


def between_predicate(value: Column, min_value=None, max_value=None, strictly: bool = False) -> Column:
    """``min <= value <= max`` (or strict), with either bound optional."""
    if min_value is None and max_value is None:
        raise ValueError("at least one of min_value and max_value is required")
    parts = []
    if min_value is not None:
        lo = F.lit(min_value) if not isinstance(min_value, Column) else min_value
        parts.append(value > lo if strictly else value >= lo)
    if max_value is not None:
        hi = F.lit(max_value) if not isinstance(max_value, Column) else max_value
        parts.append(value < hi if strictly else value <= hi)
    return reduce(lambda a, b: a & b, parts)


# ----------------------------------------------------------- general forms

def expression_is_true(df: DataFrame, expression, group_by: list[str] | None = None,
                       row_condition=None) -> DataFrame:
    """Rows (or groups, for an aggregate expression) where ``expression`` is false."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    base = _filtered(df, row_condition)
    if group_by:
        return (base.groupBy(*group_by).agg(expr.alias("expression"))
                .where(fails(F.col("expression"))))
    return base.where(fails(expr))


def expression_between(df: DataFrame, expression, min_value=None, max_value=None,
                       group_by: list[str] | None = None, row_condition=None,
                       strictly: bool = False) -> DataFrame:
    """Rows or groups whose expression lies outside the bounds.

    Output carries the group keys (or the row) and ``expression``.
    """
    expr = F.expr(expression) if isinstance(expression, str) else expression
    base = _filtered(df, row_condition)
    if group_by is not None:
        observed = base.groupBy(*group_by).agg(expr.alias("expression"))
    else:
        observed = base.withColumn("expression", expr)
    return observed.where(fails(between_predicate(F.col("expression"), min_value, max_value,
                                                  strictly)))


def _aggregate_between(df, agg: Column, min_value, max_value, group_by, row_condition,
                       strictly) -> DataFrame:
    return expression_between(df, agg, min_value, max_value, group_by or [], row_condition,
                              strictly)


def equal_expression(df: DataFrame, expression, compare_df: DataFrame | None = None,
                     compare_expression=None, group_by: list[str] | None = None,
                     compare_group_by: list[str] | None = None, row_condition=None,
                     compare_row_condition=None, tolerance: float = 0.0,
                     tolerance_percent: float | None = None) -> DataFrame:
    """Reconcile an aggregate of two tables per group.

    A group missing on one side counts as 0. Fails when ``abs(a - b) >
    tolerance`` or, with ``tolerance_percent``, when ``abs(a - b) / a`` exceeds
    it (a NULL or non-positive ``a`` passes). NULL group keys never pair.
    Output: group keys, ``expression`` (a) and ``compare_expression`` (b).
    """
    compare_df = df if compare_df is None else compare_df
    compare_expression = expression if compare_expression is None else compare_expression
    group_by = group_by or []
    compare_group_by = compare_group_by or group_by
    a_expr = F.expr(expression) if isinstance(expression, str) else expression
    b_expr = F.expr(compare_expression) if isinstance(compare_expression, str) else compare_expression
    keys = [f"col_{i + 1}" for i in range(len(group_by))]
    a = (_filtered(df, row_condition)
         .groupBy(*[F.col(g).alias(k) for g, k in zip(group_by, keys)])
         .agg(a_expr.alias("expression")))
    b = (_filtered(compare_df, compare_row_condition)
         .groupBy(*[F.col(g).alias(k) for g, k in zip(compare_group_by, keys)])
         .agg(b_expr.alias("compare_expression")))
    if keys:
        joined = a.join(b, keys, "full")
    else:
        # Two global aggregates: the compared value is a scalar subquery.
        joined = a.select("*", b.select("compare_expression").scalar().alias("compare_expression"))
    av = F.coalesce(F.col("expression"), F.lit(0))
    bv = F.coalesce(F.col("compare_expression"), F.lit(0))
    diff = F.abs(av - bv)
    if tolerance_percent is not None:
        bad = F.when(av > 0, F.try_divide(diff, av) > F.lit(tolerance_percent)).otherwise(False)
    else:
        bad = diff > F.lit(tolerance)
    return joined.select(*keys, av.alias("expression"), bv.alias("compare_expression")).where(bad)


def table_aggregation_equal_other_table(df: DataFrame, expression, compare_df: DataFrame,
                                        compare_expression=None, group_by=None, compare_group_by=None,
                                        row_condition=None, compare_row_condition=None,
                                        tolerance: float = 0.0, tolerance_percent: float | None = None) -> DataFrame:
    """An aggregate of one table equals that of another, per group."""
    return equal_expression(df, expression, compare_df, compare_expression, group_by, compare_group_by,
                            row_condition, compare_row_condition, tolerance, tolerance_percent)


# ----------------------------------------------------------- keys and nulls

def unique(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    """Non-NULL values occurring more than once, with their count ``n``."""
    return (_filtered(df, row_condition).where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def not_null(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return _filtered(df, row_condition).where(F.col(column).isNull())


def null(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    """Rows where ``column`` carries a value."""
    return _filtered(df, row_condition).where(F.col(column).isNotNull())


def _ignore_row(columns: list[str], ignore_row_if: str) -> Column:
    nulls = [F.col(c).isNull() for c in columns]
    if ignore_row_if == "all_values_are_missing":
        return reduce(lambda a, b: a & b, nulls)
    if ignore_row_if == "any_value_is_missing":
        return reduce(lambda a, b: a | b, nulls)
    raise ValueError(f"unknown ignore_row_if: {ignore_row_if}")


def compound_unique(df: DataFrame, columns: list[str], ignore_row_if: str = "all_values_are_missing",
                    row_condition=None) -> DataFrame:
    """Key tuples occurring more than once; skipped rows per ``ignore_row_if``."""
    return (_filtered(df, row_condition).where(~_ignore_row(columns, ignore_row_if))
            .groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations occurring more than once, NULL parts included."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def between(df: DataFrame, column, min_value=None, max_value=None, row_condition=None,
            strictly: bool = False) -> DataFrame:
    """Rows whose value lies outside the bounds; NULL passes."""
    return _filtered(df, row_condition).where(
        fails(between_predicate(_c(column), min_value, max_value, strictly)))


def accepted_range(df: DataFrame, column, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """As :func:`between`; with no bounds everything passes."""
    if min_value is None and max_value is None:
        return df.limit(0)
    return between(df, column, min_value, max_value, strictly=not inclusive)


def in_set(df: DataFrame, column, values: list, row_condition=None) -> DataFrame:
    """Rows whose value is outside the set; NULL fails."""
    c = _c(column)
    return _filtered(df, row_condition).where(c.isNull() | ~c.isin(values))


def not_in_set(df: DataFrame, column, values: list, row_condition=None) -> DataFrame:
    """Rows whose value is inside the forbidden set; NULL passes."""
    return _filtered(df, row_condition).where(_c(column).isin(values))


def not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Forbidden values that occur, once each, with their row count ``n``."""
    return (df.where(F.col(column).isin(values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")))


def increasing(df: DataFrame, column: str, sort_column: list | str | None = None,
               strictly: bool = True, row_condition=None, group_by: list[str] | None = None,
               decreasing: bool = False) -> DataFrame:
    """Rows not above (below) the previous row in sort order, per group.

    The first row of a group and NULLs on either side pass. A hot group is split
    across tasks.
    """
    sort_cols = sort_column if isinstance(sort_column, list) else [sort_column or column]
    base = _filtered(df, row_condition)
    prev = with_neighbour(base, group_by or [], sort_cols, [column])
    cur, before = F.col(column), F.col("prev_" + column)
    if decreasing:
        ok = cur < before if strictly else cur <= before
    else:
        ok = cur > before if strictly else cur >= before
    return prev.where(fails(ok))


def sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      group_by: list[str] | None = None) -> DataFrame:
    """Sorted values that do not step by exactly ``interval`` from the previous.

    Gaps and repeats both fail; the first row passes. With ``datepart`` the
    step is that many date parts (``day``, ``week``, ``month``, ...).
    """
    prev = with_neighbour(df, group_by or [], [column], [column])
    before = F.col("prev_" + column)
    if datepart:
        expected = F.timestamp_add(datepart, F.lit(interval), before)
        ok = F.col(column).cast("timestamp_ntz") == expected.cast("timestamp_ntz")
    else:
        ok = F.col(column) == before + F.lit(interval)
    return prev.where(before.isNotNull() & ~F.coalesce(ok, F.lit(False)))


def mutually_exclusive_ranges(df: DataFrame, lower_bound_column: str, upper_bound_column: str,
                              partition_by: list[str] | None = None, gaps: str = "allowed",
                              zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that invert, overlap, leave forbidden gaps or have NULL bounds.

    Per partition, ordered by lower then upper bound: lower < upper (<= when
    zero-length ranges are allowed), and upper vs the next lower must be
    <= (gaps allowed), = (not allowed) or < (required). The last range has no
    successor test.
    """
    lo, hi = F.col(lower_bound_column), F.col(upper_bound_column)
    joined = with_neighbour(df.withColumn("_followed", F.lit(True)), partition_by or [], [lower_bound_column, upper_bound_column],
                            [lower_bound_column, "_followed"], "_next_", following=True)
    within = lo <= hi if zero_length_range_allowed else lo < hi
    nl = F.col("_next_" + lower_bound_column)
    if gaps == "allowed":
        step = hi <= nl
    elif gaps == "not_allowed":
        step = hi == nl
    elif gaps == "required":
        step = hi < nl
    else:
        raise ValueError(f"unknown gaps option: {gaps}")
    ok = lo.isNotNull() & hi.isNotNull() & within & (F.col("_next__followed").isNull() | step)
    return joined.where(~F.coalesce(ok, F.lit(False))).select(*df.columns)


def consistent_casing(df: DataFrame, column: str, display_inconsistent_columns: bool = True) -> DataFrame:
    """Values that differ only by case.

    Per clash: ``lower_value`` and the number of distinct ``spellings``. The
    summary form returns one row with the count of clashing groups when it
    is not zero (a NULL value counts as a failure there).
    """
    distinct = df.select(column).distinct()
    clashes = (distinct.where(F.col(column).isNotNull())
               .groupBy(F.lower(F.col(column)).alias("lower_value"))
               .agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") > 1))
    if display_inconsistent_columns:
        return clashes
    total = distinct.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.lower(F.col(column)))).alias("inconsistent"))
    return total.where(F.col("inconsistent") != 0)


def pair_greater(df: DataFrame, column_a, column_b, or_equal: bool = False,
                 row_condition=None) -> DataFrame:
    """Rows where A is not greater than (or equal to) B; NULL passes."""
    a, b = _c(column_a), _c(column_b)
    return _filtered(df, row_condition).where(fails(a >= b if or_equal else a > b))


def pair_equal(df: DataFrame, column_a, column_b, row_condition=None) -> DataFrame:
    """Rows where A differs from B; NULL passes."""
    return _filtered(df, row_condition).where(fails(_c(column_a) == _c(column_b)))


def pair_in_set(df: DataFrame, column_a, column_b, value_pairs: list[tuple],
                row_condition=None) -> DataFrame:
    """Rows whose (A, B) is not a listed pair, in three-valued logic."""
    a, b = _c(column_a), _c(column_b)
    any_pair = reduce(lambda x, y: x | y, [(a == F.lit(x)) & (b == F.lit(y)) for x, y in value_pairs])
    return _filtered(df, row_condition).where(fails(any_pair))


def unique_within_record(df: DataFrame, columns: list[str],
                         ignore_row_if: str = "all_values_are_missing",
                         row_condition=None) -> DataFrame:
    """Rows whose listed columns are not all different; other NULLs fail."""
    arr = F.array(*[F.col(c).cast("string") for c in columns])
    distinct_non_null = F.size(F.array_distinct(F.array_compact(arr)))
    bad = distinct_non_null < F.lit(len(columns))
    return _filtered(df, row_condition).where(~_ignore_row(columns, ignore_row_if)).where(bad)


# ----------------------------------------------------------- strings

def value_lengths_between(df: DataFrame, column: str, min_value=None, max_value=None,
                          row_condition=None, strictly: bool = False) -> DataFrame:
    """Rows whose value length (code points) is outside the bounds."""
    return between(df, F.length(F.col(column)), min_value, max_value, row_condition, strictly)


def value_lengths_equal(df: DataFrame, column: str, value: int, row_condition=None) -> DataFrame:
    """Rows whose value length differs from ``value``; NULL passes."""
    return _filtered(df, row_condition).where(fails(F.length(F.col(column)) == F.lit(value)))


def _combine(terms: list[Column], match_on: str) -> Column:
    if match_on == "any":
        return reduce(lambda a, b: a | b, terms)
    if match_on == "all":
        return reduce(lambda a, b: a & b, terms)
    raise ValueError(f"match_on must be 'any' or 'all', not {match_on}")


def like_pattern(df: DataFrame, column: str, like_pattern: str, row_condition=None) -> DataFrame:
    """Rows not matching a case-sensitive LIKE pattern; NULL passes."""
    return _filtered(df, row_condition).where(fails(F.col(column).like(like_pattern)))


def not_like_pattern(df: DataFrame, column: str, like_pattern: str, row_condition=None) -> DataFrame:
    """Rows matching a LIKE pattern that must not match; NULL passes."""
    return _filtered(df, row_condition).where(fails(~F.col(column).like(like_pattern)))


def like_pattern_list(df: DataFrame, column: str, like_pattern_list: list[str],
                      match_on: str = "any", row_condition=None) -> DataFrame:
    """Rows matching none (``any``) or not all (``all``) of the patterns."""
    terms = [F.col(column).like(p) for p in like_pattern_list]
    return _filtered(df, row_condition).where(fails(_combine(terms, match_on)))


def not_like_pattern_list(df: DataFrame, column: str, like_pattern_list: list[str],
                          match_on: str = "any", row_condition=None) -> DataFrame:
    """Negative form: with ``any`` a row fails only when every pattern matches."""
    terms = [~F.col(column).like(p) for p in like_pattern_list]
    return _filtered(df, row_condition).where(fails(_combine(terms, match_on)))


def _regex(pattern: str, flags: str = "") -> str:
    return f"(?{flags}){pattern}" if flags else pattern


def regex_match(df: DataFrame, column: str, regex: str, row_condition=None, flags: str = "") -> DataFrame:
    """Rows without an unanchored match of ``regex``; NULL fails."""
    found = F.coalesce(F.col(column).rlike(_regex(regex, flags)), F.lit(False))
    return _filtered(df, row_condition).where(~found)


def regex_not_match(df: DataFrame, column: str, regex: str, row_condition=None, flags: str = "") -> DataFrame:
    """Rows with a match of a forbidden ``regex``; NULL passes."""
    found = F.coalesce(F.col(column).rlike(_regex(regex, flags)), F.lit(False))
    return _filtered(df, row_condition).where(found)


def regex_list_match(df: DataFrame, column: str, regex_list: list[str], match_on: str = "any",
                     row_condition=None, flags: str = "") -> DataFrame:
    """Rows matching none (``any``) or not all (``all``) of the patterns; NULL fails."""
    terms = [F.coalesce(F.col(column).rlike(_regex(r, flags)), F.lit(False)) for r in regex_list]
    return _filtered(df, row_condition).where(~_combine(terms, match_on))


def regex_list_not_match(df: DataFrame, column: str, regex_list: list[str], match_on: str = "any",
                         row_condition=None, flags: str = "") -> DataFrame:
    """Negative form: with ``any`` a row fails only when every pattern matches."""
    terms = [~F.coalesce(F.col(column).rlike(_regex(r, flags)), F.lit(False)) for r in regex_list]
    return _filtered(df, row_condition).where(~_combine(terms, match_on))


# ----------------------------------------------------------- aggregates

def min_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                strictly=False):
    return _aggregate_between(df, F.min(column), min_value, max_value, group_by, row_condition, strictly)


def max_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                strictly=False):
    return _aggregate_between(df, F.max(column), min_value, max_value, group_by, row_condition, strictly)


def sum_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                strictly=False):
    return _aggregate_between(df, F.sum(column), min_value, max_value, group_by, row_condition, strictly)


def mean_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                 strictly=False):
    return _aggregate_between(df, F.avg(column), min_value, max_value, group_by, row_condition, strictly)


def stddev_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                   strictly=False):
    """Sample standard deviation within bounds; a single value passes."""
    return _aggregate_between(df, F.stddev_samp(column), min_value, max_value, group_by,
                              row_condition, strictly)


def quantile_between(df: DataFrame, column: str, quantile: float, min_value=None, max_value=None,
                     group_by: list[str] | None = None, row_condition=None,
                     strictly: bool = False) -> DataFrame:
    """Exact interpolated quantile within bounds (skew-safe ranking)."""
    base = _filtered(df, row_condition)
    q = exact_quantiles(base, group_by or [], column, {"expression": quantile})
    return q.where(fails(between_predicate(F.col("expression"), min_value, max_value, strictly)))


def median_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                   strictly=False):
    return quantile_between(df, column, 0.5, min_value, max_value, group_by, row_condition, strictly)


def distinct_count_compare(df: DataFrame, column: str, value: int, op: str = "=",
                           group_by: list[str] | None = None, row_condition=None) -> DataFrame:
    """Groups whose non-NULL distinct count is not ``op`` value (=, >, <)."""
    n = F.count_distinct(F.col(column))
    pred = {"=": n == F.lit(value), ">": n > F.lit(value), "<": n < F.lit(value)}[op]
    base = _filtered(df, row_condition)
    return (base.groupBy(*(group_by or [])).agg(n.alias("expression"), pred.alias("_ok"))
            .where(fails(F.col("_ok"))).drop("_ok"))


def unique_value_count_between(df, column, min_value=None, max_value=None, group_by=None,
                               row_condition=None, strictly=False):
    return _aggregate_between(df, F.count_distinct(F.col(column)), min_value, max_value, group_by,
                              row_condition, strictly)


def proportion_unique_between(df, column, min_value=None, max_value=None, group_by=None,
                              row_condition=None, strictly=False):
    """Distinct / non-NULL count within bounds; no non-NULL value passes."""
    ratio = F.try_divide(F.count_distinct(F.col(column)).cast("double"), F.count(F.col(column)))
    return _aggregate_between(df, ratio, min_value, max_value, group_by, row_condition, strictly)


def _value_set(spark, values: list, dtype: T.DataType) -> DataFrame:
    schema = T.StructType([T.StructField("value", dtype)])
    return spark.createDataFrame([(v,) for v in values], schema)


def distinct_values_in_set(df: DataFrame, column: str, values: list, row_condition=None) -> DataFrame:
    """Distinct column values outside the set (NULL included)."""
    dtype = df.schema[column].dataType
    s = F.broadcast(_value_set(df.sparkSession, values, dtype))
    vals = _filtered(df, row_condition).select(F.col(column).alias("value")).distinct()
    return vals.join(s, vals["value"] == s["value"], "left_anti")


def distinct_values_contain_set(df: DataFrame, column: str, values: list, row_condition=None) -> DataFrame:
    """Set members missing from the column."""
    dtype = df.schema[column].dataType
    s = _value_set(df.sparkSession, values, dtype)
    vals = _filtered(df, row_condition).select(F.col(column).alias("value")).where(
        F.col("value").isin(values)).distinct()
    return s.join(vals, "value", "left_anti")


def distinct_values_equal_set(df: DataFrame, column: str, values: list, row_condition=None) -> DataFrame:
    """Unmatched values on either side, tagged ``not_in_set`` or ``missing``."""
    extra = distinct_values_in_set(df, column, values, row_condition).select(
        F.lit("not_in_set").alias("side"), "value")
    missing = distinct_values_contain_set(df, column, values, row_condition).select(
        F.lit("missing").alias("side"), "value")
    return extra.unionByName(missing)


def most_common_value_at_rank(df: DataFrame, column: str, values: list, top_n: int,
                              row_condition=None) -> DataFrame:
    """One row: the value at exactly rank ``top_n`` by frequency, its count, pass flag.

    Ranks are by row count descending, ties by value ascending; NULL is
    excluded. Frequencies are a partial aggregate, so only distinct values
    reach the final ordering.
    """
    freq = (_filtered(df, row_condition).where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))
    top = freq.orderBy(F.col("row_count").desc(), F.col(column).asc()).limit(top_n)
    w = Window.orderBy(F.col("row_count").desc(), F.col(column).asc())
    at = top.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == top_n)
    return at.select(F.col(column).alias("value"), "row_count",
                     F.col(column).isin(values).alias("passed"))


def multicolumn_sum_equal(df: DataFrame, columns: list[str], sum_total: float,
                          group_by: list[str] | None = None, row_condition=None) -> DataFrame:
    """Groups whose column totals do not add up to ``sum_total``."""
    total = reduce(lambda a, b: a + b, [F.sum(c) for c in columns])
    base = _filtered(df, row_condition)
    return (base.groupBy(*(group_by or [])).agg(total.alias("total"))
            .where(fails(F.col("total") == F.lit(sum_total))))


def column_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, non-NULL count and non-NULL distinct count, in one pass.

    One aggregation computes every column's figures; ``stack`` turns the
    single wide row into one row per column.
    """
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_distinct(F.col(c)).alias(f"_nd{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _nn{i}, _nd{i}" for i, c in enumerate(columns))
    return wide.selectExpr("_rows AS row_count",
                           f"stack({len(columns)}, {stack}) AS (column_name, non_null, distinct_values)")


def not_null_proportion(df: DataFrame, columns: list[str] | None = None, at_least: float = 0.0,
                        at_most: float = 1.0) -> DataFrame:
    """Share of non-NULLs per column with a pass flag; an empty table passes."""
    columns = columns or df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', _nn{i}" for i, c in enumerate(columns))
    s = counts.selectExpr("_rows AS row_count", f"stack({len(columns)}, {stack}) AS (column_name, non_null)")
    prop = F.try_divide(F.col("non_null").cast("double"), F.col("row_count"))
    return s.select("column_name", prop.alias("proportion"),
                    F.coalesce(between_predicate(prop, at_least, at_most), F.lit(True)).alias("passed"))


def at_least_one_and_not_constant(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: non-NULL count, distinct count and both verdicts."""
    s = column_summary(df, columns)
    return s.select("column_name", "non_null", "distinct_values",
                    (F.col("non_null") > 0).alias("at_least_one"),
                    (F.col("distinct_values") != 1).alias("not_constant"))


def row_count_between(df: DataFrame, min_value=None, max_value=None, group_by: list[str] | None = None,
                      row_condition=None, strictly: bool = False) -> DataFrame:
    return _aggregate_between(df, F.count(F.lit(1)), min_value, max_value, group_by,
                              row_condition, strictly)


def row_count_equal(df: DataFrame, value: int, group_by: list[str] | None = None,
                    row_condition=None) -> DataFrame:
    base = _filtered(df, row_condition)
    return (base.groupBy(*(group_by or [])).agg(F.count(F.lit(1)).alias("expression"))
            .where(F.col("expression") != F.lit(value)))


# ----------------------------------------------------------- across tables

def row_count_equal_other_table(df: DataFrame, compare_df: DataFrame, group_by=None,
                                compare_group_by=None, factor: float = 1, row_condition=None,
                                compare_row_condition=None) -> DataFrame:
    """count(df) = count(other) * factor, per group; a missing group counts 0."""
    return equal_expression(df, F.count(F.lit(1)), compare_df, F.count(F.lit(1)) * F.lit(factor),
                            group_by, compare_group_by, row_condition, compare_row_condition)


def distinct_count_equal_other_table(df: DataFrame, compare_df: DataFrame, column: str,
                                     compare_column: str, row_condition=None,
                                     compare_row_condition=None) -> DataFrame:
    return equal_expression(df, F.count_distinct(F.col(column)), compare_df,
                            F.count_distinct(F.col(compare_column)), None, None,
                            row_condition, compare_row_condition)


def rowcount_comparison(df: DataFrame, compare_df: DataFrame) -> DataFrame:
    """One row: both counts, |a - b| and the ``fewer rows than`` failures.

    ``fewer_failures`` is the excess of A over B plus one (1 when equal), else 0.
    """
    count_b = compare_df.select(F.count(F.lit(1))).scalar()
    both = df.agg(F.count(F.lit(1)).alias("count_a")).select("count_a", count_b.alias("count_b"))
    return both.select(
        "count_a", "count_b",
        F.abs(F.col("count_a") - F.col("count_b")).alias("equal_failures"),
        F.when(F.col("count_a") >= F.col("count_b"),
               F.col("count_a") - F.col("count_b") + 1).otherwise(F.lit(0)).cast("bigint")
         .alias("fewer_failures"))


def differing_parts(a: DataFrame, b: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """Rows of two tables in those of ``parts`` hash parts whose content differs.

    One pass adds up the row hashes per part, so only sums are shuffled. Equal
    sums mean equal rows, up to a chance of one in 2^128 per part.
    """
    def split(rows: DataFrame) -> DataFrame:
        # Hashing skips NULLs, so they are hashed as flags.
        values = [*[F.col(c) for c in rows.columns], *[F.col(c).isNull() for c in rows.columns]]
        return rows.withColumn("_part", F.pmod(F.xxhash64(F.lit(0), *values), F.lit(parts)).cast("int")).withColumn(
            "_digest", F.struct(*[F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)").alias(f"h{salt}") for salt in (1, 2)]))

    sides = [split(rows) for rows in (a, b)]
    sums = [side.groupBy("_part").agg(F.struct(F.sum("_digest.h1"), F.sum("_digest.h2")).alias(name))
            for side, name in zip(sides, ("_a", "_b"))]
    # At most ``parts`` rows.
    different = F.broadcast(sums[0].join(sums[1], "_part", "full_outer").where(~F.col("_a").eqNullSafe(F.col("_b"))).select("_part"))
    first, second = [side.join(different, "_part", "left_semi").drop("_part", "_digest") for side in sides]
    return first, second


def equality(df: DataFrame, compare_df: DataFrame, compare_columns: list[str] | None = None, parts: int = 0) -> DataFrame:
    """Symmetric set difference tagged ``a_minus_b`` / ``b_minus_a``; NULLs equal.

    For large tables that should be nearly equal, set ``parts`` to some
    thousands: rows are then only compared in parts whose digests differ.
    """
    cols = compare_columns or df.columns
    a = df.select(*cols)
    b = compare_df.select(*cols)
    if parts:
        a, b = differing_parts(a, b, parts)
    return (a.subtract(b).select(F.lit("a_minus_b").alias("which_diff"), *cols)
            .unionByName(b.subtract(a).select(F.lit("b_minus_a").alias("which_diff"), *cols)))


def cardinality_equality(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """Symmetric difference of (value, count) histograms of two columns."""
    a = df.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("n"))
    b = to.groupBy(F.col(field).alias(column)).agg(F.count(F.lit(1)).alias("n"))
    return equality(a, b)


def relationships_where(df: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition=None, to_condition=None) -> DataFrame:
    """Child rows whose non-NULL key has no parent, each side filtered first."""
    child = _filtered(df, from_condition).where(F.col(column).isNotNull())
    parent = _filtered(to, to_condition).select(F.col(field).alias("_parent_key")).distinct()
    return child.join(parent, child[column] == parent["_parent_key"], "left_anti")


# ----------------------------------------------------------- freshness

def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(as_of).cast("timestamp_ntz") if not isinstance(as_of, Column) else as_of


def _minus(ts: Column, datepart: str, interval: int) -> Column:
    return F.timestamp_add(datepart, F.lit(-interval), ts)


def recency(df: DataFrame, field: str, datepart: str, interval: int, as_of=None) -> DataFrame:
    """One row: latest value and whether it is within ``interval`` of ``as_of``.

    An empty table passes.
    """
    latest = F.max(F.col(field))
    threshold = _minus(_as_of(as_of), datepart, interval)
    return df.agg(latest.alias("latest")).select(
        "latest", F.coalesce(F.col("latest").cast("timestamp_ntz") >= threshold,
                             F.lit(True)).alias("passed"))


def recent_data(df: DataFrame, column: str, datepart: str, interval: int, as_of=None,
                row_condition=None) -> DataFrame:
    """One row: latest non-future value (1970-01-01 when none) and a pass flag."""
    now = _as_of(as_of)
    base = _filtered(df, row_condition).where(F.col(column).cast("timestamp_ntz") <= now)
    latest = F.coalesce(F.max(F.col(column).cast("timestamp_ntz")),
                        F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    return base.agg(latest.alias("latest")).select(
        "latest", (F.col("latest") > _minus(now, datepart, interval)).alias("passed"))


def grouped_recent_data(df: DataFrame, group_by: list[str], timestamp_column: str, datepart: str,
                        interval: int, as_of=None, row_condition=None) -> DataFrame:
    """Groups whose latest non-future row is older than ``as_of - interval``."""
    now = _as_of(as_of)
    base = _filtered(df, row_condition).where(F.col(timestamp_column).cast("timestamp_ntz") <= now)
    return (base.groupBy(*group_by).agg(F.max(timestamp_column).alias("latest"))
            .where(F.col("latest").cast("timestamp_ntz") < _minus(now, datepart, interval)))


def data_for_every_n_datepart(df: DataFrame, date_col: str, date_part: str = "day",
                              interval: int | None = None, row_condition=None,
                              exclusion_condition=None, test_start_date=None,
                              test_end_date=None) -> DataFrame:
    """Periods between the bounds with no rows, one row for each.

    A period is ``interval`` date parts long (``hour``, ``day``, ``week``,
    ``month``, ``quarter`` or ``year``), counted from the lower bound. Bounds
    default to the data's min and max; the end is excluded. The spine is
    generated from the one-row bounds, so its size follows the calendar, not
    the data. ``exclusion_condition`` keeps only the gaps it selects.
    """
    base = _filtered(df, row_condition)
    part = F.date_trunc(date_part, F.col(date_col).cast("timestamp_ntz")).cast("timestamp_ntz")
    bounds = base.agg(F.min(part).alias("_s"), F.max(part).alias("_e"))
    if test_start_date is not None:
        bounds = bounds.withColumn("_s", F.lit(test_start_date).cast("timestamp_ntz"))
    if test_end_date is not None:
        bounds = bounds.withColumn("_e", F.lit(test_end_date).cast("timestamp_ntz"))
    size = interval or 1
    parts = F.timestamp_diff(date_part, F.col("_s"), F.col("_e") - F.expr("INTERVAL 1 SECOND"))
    spine = bounds.where(F.col("_s") < F.col("_e")).select(
        "_s", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(parts / size))).alias("_bucket"))
    first = bounds.select("_s").scalar()
    seen = base.select(F.floor(F.timestamp_diff(date_part, first, part) / size).alias("_bucket")).distinct()
    start = F.timestamp_add(date_part, F.col("_bucket") * size, F.col("_s"))
    gaps = spine.join(seen, "_bucket", "left_anti").select(
        (start if date_part == "hour" else start.cast("date")).alias("date_" + date_part))
    if exclusion_condition is not None:
        cond = F.expr(exclusion_condition) if isinstance(exclusion_condition, str) else exclusion_condition
        gaps = gaps.where(cond)
    return gaps


def within_n_stdevs(df: DataFrame, column: str, group_by: list[str] | None = None,
                    sigma_threshold: float = 3) -> DataFrame:
    """Groups whose sum lies more than ``sigma`` sample deviations from the mean sum.

    The mean and deviation come from one scalar subquery over the per-group sums.
    """
    sums = df.groupBy(*(group_by or [])).agg(F.sum(column).alias("s"))
    stats = sums.select(F.struct(F.avg("s").alias("mean"), F.stddev_samp("s").alias("sd"))).scalar()
    z = F.try_divide(F.col("s") - stats["mean"], stats["sd"])
    return sums.withColumn("z", z).where(F.abs(F.col("z")) > F.lit(sigma_threshold))


def within_n_moving_stdevs(df: DataFrame, column: str, date_column: str,
                           group_by: list[str] | None = None, period: str = "day",
                           lookback_periods: int = 1, trend_periods: int = 7,
                           test_periods: int = 14, sigma_threshold: float = 3,
                           sigma_threshold_upper: float | None = None,
                           sigma_threshold_lower: float | None = None,
                           take_diffs: bool = True, take_logs: bool = True,
                           as_of=None) -> DataFrame:
    """Per-period totals that jump more than sigma moving deviations from trend.

    Sums per (group, period); optional ln (0 and NULL become 0); optional
    difference from ``lookback_periods`` rows back (missing: 0); z-score
    against avg and sample stddev of the previous ``trend_periods`` rows.
    Only the ``test_periods`` before the current period are reported; a zero
    or NULL deviation passes. The series is pre-aggregated per period, so the
    window holds one row per group and period.
    """
    groups = group_by or []
    upper = sigma_threshold_upper if sigma_threshold_upper is not None else sigma_threshold
    lower = sigma_threshold_lower if sigma_threshold_lower is not None else -sigma_threshold
    p = F.date_trunc(period, F.col(date_column).cast("timestamp_ntz")).cast("date")
    series = df.groupBy(*groups, p.alias("period")).agg(F.sum(column).alias("total"))
    v = F.col("total")
    if take_logs:
        v = F.when(v.isNull() | (v == 0), F.lit(0.0)).otherwise(F.ln(v))
    series = series.withColumn("v", v)
    order = Window.partitionBy(*groups).orderBy("period")
    if take_diffs:
        series = series.withColumn(
            "d", F.col("v") - F.coalesce(F.lag("v", lookback_periods).over(order), F.lit(0.0)))
    else:
        series = series.withColumn("d", F.col("v"))
    trend = order.rowsBetween(-trend_periods, -1)
    series = (series.withColumn("_avg", F.avg("d").over(trend))
              .withColumn("_sd", F.stddev_samp("d").over(trend)))
    z = F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(None).cast("double")).otherwise(
        (F.col("d") - F.col("_avg")) / F.col("_sd"))
    series = series.withColumn("z", z)
    now = F.date_trunc(period, _as_of(as_of)).cast("date")
    start = F.timestamp_add(period, F.lit(-test_periods), now).cast("date")
    return series.where((F.col("period") >= start) & (F.col("period") < now)
                        & ((F.col("z") > upper) | (F.col("z") < lower)))


# ----------------------------------------------------------- schema contract

def columns_match_set(schema: DataFrame, table: str, column_list: list[str],
                      ordered: bool = False) -> DataFrame:
    """Columns present on one side only (or, ordered, at a different position).

    ``schema`` is :func:`schema_table` output; names compare upper-cased.
    Output: table_name, column_name, issue.
    """
    spark = schema.sparkSession
    have = (schema.where(F.col("table_name") == table)
            .select(F.upper("column_name").alias("name"), "ordinal"))
    want = spark.createDataFrame([(c.upper(), i + 1) for i, c in enumerate(column_list)],
                                 "name string, want_ordinal int")
    keys = ["name"]
    joined = have.join(want, keys, "full")
    issue = (F.when(F.col("ordinal").isNull(), F.lit("missing"))
             .when(F.col("want_ordinal").isNull(), F.lit("unexpected")))
    if ordered:
        issue = issue.when(F.col("ordinal") != F.col("want_ordinal"), F.lit("wrong position"))
    return joined.select(F.lit(table).alias("table_name"), F.col("name").alias("column_name"),
                         issue.alias("issue")).where(F.col("issue").isNotNull())


def column_count_equal_other_table(schema: DataFrame, table: str, compare_table: str) -> DataFrame:
    """One row when two tables have different column counts."""
    counts = schema.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    a = counts.where(F.col("table_name") == table).select(F.col("n").alias("n_a"))
    b = counts.where(F.col("table_name") == compare_table).select("n").scalar()
    return a.select("n_a", b.alias("n_b")).where(F.col("n_a") != F.col("n_b"))


def schema_table(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, ordinal, column_name, data_type) for every table's columns."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string")
