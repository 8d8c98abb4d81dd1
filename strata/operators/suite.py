"""Run a suite of checks over several tables as one plan.

Each check names a table, a column, a test and its parameters, plus the
``severity`` / ``warn_if`` / ``error_if`` thresholds and an optional row
filter (``where``) and failure calculation (``fail_calc``, default: the count
of violation rows). The result has one row per check:
(table_name, column_name, test, failures, severity, status).

Row-level checks of one table (not_null, between, in_set, not_in_set,
expression) are fused into a single aggregation of ``count_if`` terms, so a
table is scanned once for all of them. Grouped checks such as ``unique`` get
their own partial/final aggregation. Nothing is collected: the suite is a
union of one-row aggregates that Spark runs as one job.
"""

from __future__ import annotations

import datetime as dt
import operator
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import checks as C
from strata.operators.tables import write_version

_OPS = {"!=": operator.ne, "<>": operator.ne, "==": operator.eq, "=": operator.eq,
        ">=": operator.ge, "<=": operator.le, ">": operator.gt, "<": operator.lt}
_THRESHOLD = re.compile(r"^\s*(!=|<>|==|=|>=|<=|>|<)\s*(-?\d+(?:\.\d+)?)\s*$")


def threshold(spec: str, failures: Column) -> Column:
    """Turn a threshold such as ``'!=0'`` or ``'>10'`` into a test on ``failures``."""
    m = _THRESHOLD.match(spec)
    if not m:
        raise ValueError(f"bad threshold: {spec!r}")
    op, num = m.group(1), float(m.group(2))
    return _OPS[op](failures, F.lit(num))


@dataclass
class Check:
    """One test of one column (or of a whole table when ``column`` is None)."""

    table: str
    column: str | None
    test: str
    params: dict = field(default_factory=dict)
    severity: str = "error"
    warn_if: str = "!=0"
    error_if: str = "!=0"
    where: str | Column | None = None
    fail_calc: Column | None = None


def row_violation(check: Check) -> Column | None:
    """Predicate that marks the rows which fail a check of single rows; None for checks that need the whole table."""
    col = F.col(check.column) if check.column else None
    p = check.params
    if check.test == "not_null":
        return col.isNull()
    if check.test == "between":
        return C.fails(C.between_predicate(col, p.get("min_value"), p.get("max_value"),
                                           p.get("strictly", False)))
    if check.test == "in_set":
        return col.isNull() | ~col.isin(p["values"])
    if check.test == "not_in_set":
        return F.coalesce(col.isin(p["values"]), F.lit(False))
    if check.test == "expression":
        expr = F.expr(p["expression"]) if isinstance(p["expression"], str) else p["expression"]
        return C.fails(expr)
    return None


# Tests that produce a violations DataFrame.
_GROUPED = {
    "unique": lambda df, c, p: C.unique(df, c),
    "unique_combination": lambda df, c, p: C.unique_combination(df, p["columns"]),
    "compound_unique": lambda df, c, p: C.compound_unique(df, p["columns"],
                                                          p.get("ignore_row_if", "all_values_are_missing")),
    "accepted_values_set": lambda df, c, p: C.distinct_values_in_set(df, c, p["values"]),
    "relationships": lambda df, c, p: C.relationships_where(df, c, p["to"], p["field"]),
    "row_count_between": lambda df, c, p: C.row_count_between(df, p.get("min_value"), p.get("max_value"),
                                                              p.get("group_by")),
    "mean_between": lambda df, c, p: C.mean_between(df, c, p.get("min_value"), p.get("max_value"),
                                                    p.get("group_by")),
    "recency": lambda df, c, p: C.recency(df, c, p["datepart"], p["interval"], p.get("as_of"))
                                .where(~F.col("passed")),
}


def _status(failures: Column, severity: Column, warn_if: str, error_if: str) -> Column:
    return (F.when((severity == "error") & threshold(error_if, failures), F.lit("fail"))
            .when(threshold(warn_if, failures), F.lit("warn"))
            .otherwise(F.lit("pass")))


def run_checks(tables: dict[str, DataFrame], suite: list[Check]) -> DataFrame:
    """Evaluate ``suite`` over ``tables``; one status row per check, in suite order."""
    parts: list[DataFrame] = []
    fused: dict[tuple, list[tuple[int, Check, Column]]] = {}
    for i, check in enumerate(suite):
        pred = row_violation(check) if check.fail_calc is None else None
        if pred is not None:
            fused.setdefault((check.table, str(check.where)), []).append((i, check, pred))
            continue
        df = tables[check.table]
        if check.where is not None:
            df = df.where(F.expr(check.where) if isinstance(check.where, str) else check.where)
        if check.test in _GROUPED:
            violations = _GROUPED[check.test](df, check.column, check.params)
        elif callable(getattr(C, check.test, None)):
            # Any check of the library by name: (table, column, **params) -> violations.
            fn = getattr(C, check.test)
            violations = fn(df, check.column, **check.params) if check.column else fn(df, **check.params)
        else:
            raise ValueError(f"unknown test: {check.test}")
        calc = check.fail_calc if check.fail_calc is not None else F.count(F.lit(1))
        parts.append(violations.agg(F.coalesce(calc, F.lit(0)).cast("bigint").alias("failures"))
                     .select(F.lit(i).alias("_i"), "failures"))
    for (table, _), items in fused.items():
        df = tables[table]
        where = items[0][1].where
        if where is not None:
            df = df.where(F.expr(where) if isinstance(where, str) else where)
        wide = df.agg(*[F.count_if(pred).alias(f"_f{i}") for i, _, pred in items])
        stack = ", ".join(f"{i}, _f{i}" for i, _, _ in items)
        parts.append(wide.selectExpr(f"stack({len(items)}, {stack}) AS (_i, failures)")
                     .select(F.col("_i").cast("int").alias("_i"), F.col("failures").cast("bigint")))
    spark = next(iter(tables.values())).sparkSession
    meta = spark.createDataFrame(
        [(i, c.table, c.column, c.test, c.severity, c.warn_if, c.error_if) for i, c in enumerate(suite)],
        "_i int, table_name string, column_name string, test string, severity string, "
        "warn_if string, error_if string")
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    joined = F.broadcast(meta).join(results, "_i")
    # Thresholds differ per check, so evaluate them per row from literals.
    status = None
    for i, c in enumerate(suite):
        s = _status(F.col("failures"), F.col("severity"), c.warn_if, c.error_if)
        status = F.when(F.col("_i") == i, s) if status is None else status.when(F.col("_i") == i, s)
    return (joined.select("_i", "table_name", "column_name", "test", "failures", "severity",
                          status.alias("status"))
            .orderBy("_i").drop("_i"))


def write_checked(spark: SparkSession, df: DataFrame, path: str, table: str, suite: list[Check],
                  partition_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rebuild a table and check it in the same pass; returns the table and one status row per check.

    ``suite`` may only hold checks of single rows without a filter of their own;
    statuses are those that ``run_checks`` would give afterwards.
    """
    tests = {f"f{i}": row_violation(check) for i, check in enumerate(suite)}
    wrong = [c.test for c, test in zip(suite, tests.values()) if test is None or c.where is not None or c.fail_calc is not None]
    if wrong:
        raise ValueError(f"these checks need the whole table: {wrong}")
    seen = Observation()
    written = write_version(spark, df, path, partition_by, figures={n: F.count_if(test) for n, test in tests.items()},
                            observation=seen)
    counts = seen.get
    rows = [(i, c.column, c.test, c.severity, int(counts.get(f"f{i}") or 0)) for i, c in enumerate(suite)]
    found = spark.createDataFrame(rows, "_i int, column_name string, test string, severity string, failures bigint")
    status = reduce(lambda other, i: F.when(F.col("_i") == i, _status(
        F.col("failures"), F.col("severity"), suite[i].warn_if, suite[i].error_if)).otherwise(other), range(len(suite)), F.lit("pass"))
    return written, found.select(F.lit(table).alias("table_name"), "column_name", "test", "failures", "severity",
                                 status.alias("status"))


def append_results(spark: SparkSession, results: DataFrame, path: str,
                   run_at: dt.datetime | None = None) -> DataFrame:
    """Append suite results with the run time to a Parquet results table."""
    stamp = F.lit(run_at).cast("timestamp_ntz") if run_at else F.localtimestamp()
    results.withColumn("run_at", stamp).write.mode("append").parquet(path)
    return spark.read.parquet(path)
