"""Table reshaping and set operations as DataFrame transforms.

pivot / unpivot, union by name over differing schemas, catalog pattern unions,
column projection with renaming, blank-to-NULL cleaning, value frequencies,
distinct set difference and intersection, surrogate keys, exact and
approximate percentiles, and column profiles.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.ranking import exact_quantiles, null_safe_join, rank_within_groups

_AGGS = {"sum": F.sum, "count": F.count, "avg": F.avg, "max": F.max, "min": F.min}
_CMPS = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
         ">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
         "<=": lambda a, b: a <= b}


def slugify(value: str) -> str:
    """Column-name slug: lower case, non-word characters to ``_``, no leading digit."""
    s = re.sub(r"[^a-z0-9_]+", "_", str(value).lower()).strip("_") or "_"
    return f"_{s}" if s[0].isdigit() else s


def pivot(df: DataFrame, group_by: list[str], column: str, values: list, alias: bool = True,
          agg: str = "sum", cmp: str = "=", prefix: str = "", suffix: str = "",
          then_value=1, else_value=0, distinct: bool = False,
          names: dict | None = None) -> DataFrame:
    """One column per listed value: ``agg(case when column cmp value then ... else ...)``.

    Absent cells take ``else_value`` (never NULL), which also enters ``avg``
    and ``count``. Column names are prefix + value + suffix (or ``names``),
    slugified unless ``alias`` is false. Runs as a single aggregation, unlike
    a native pivot that only tests equality and leaves absent cells NULL.
    """
    fn = _AGGS[agg]
    cols = []
    for v in values:
        case = F.when(_CMPS[cmp](F.col(column), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        expr = F.count_distinct(case) if (distinct and agg == "count") else fn(case)
        if distinct and agg == "sum":
            expr = F.sum_distinct(case)
        name = (names or {}).get(v, f"{prefix}{v}{suffix}")
        cols.append(expr.alias(slugify(name) if alias and names is None else name))
    return df.groupBy(*group_by).agg(*cols)


def _to_text(c: Column, dtype: T.DataType) -> Column:
    """Value as text: booleans as true/false, doubles in plain decimal form."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Spark writes large and small numbers with an exponent; decimals hold the same digits without one.
        text, size = c.cast("string"), F.abs(c)
        plain = (F.when((size >= 1e7) & (size < 1e20), text.try_cast("decimal(38,18)").cast("string"))
                 .when((size < 1e-3) & (size >= 1e-20), text.try_cast("decimal(38,37)").cast("string")))
        return F.coalesce(F.regexp_replace(plain, r"(\.\d+?)0*$", "$1"), text)
    return c.cast("string")


def unpivot(df: DataFrame, exclude: list[str] | None = None, remove: list[str] | None = None,
            field_name: str = "field_name", value_name: str = "value",
            cast_to: str = "string") -> DataFrame:
    """Columns to (field, value) rows; NULLs are kept.

    ``exclude`` names the kept id columns, ``remove`` drops columns; both
    compare case-insensitively. Every value is cast to one type first. Spark
    plans this as a single Expand over one scan.
    """
    ex = {c.lower() for c in (exclude or [])}
    rm = {c.lower() for c in (remove or [])}
    ids = [c for c in df.columns if c.lower() in ex]
    fields = [f for f in df.schema.fields if f.name.lower() not in ex | rm]
    casted = df.select(*ids, *[(_to_text(F.col(f.name), f.dataType) if cast_to == "string"
                                else F.col(f.name).cast(cast_to)).alias(f.name) for f in fields])
    return casted.unpivot(ids, [f.name for f in fields], field_name, value_name)


def union_relations(relations: dict[str, DataFrame], column_override: dict | None = None,
                    include: list[str] | None = None, exclude: list[str] | None = None,
                    source_column_name: str | None = "_source_relation") -> DataFrame:
    """Union all, by column name, over the superset of columns.

    Columns appear in first-seen order with the first-seen type unless
    overridden; a column missing from a relation is NULL. A leading column
    names each row's relation. ``include`` and ``exclude`` are exclusive.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot both be given")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType | str] = {}
    for df in relations.values():
        for f in df.schema.fields:
            key = f.name.lower()
            if include and key not in {c.lower() for c in include}:
                continue
            if exclude and key in {c.lower() for c in exclude}:
                continue
            if key not in types:
                order.append(f.name)
                types[key] = override.get(key, f.dataType)
    parts = []
    for name, df in relations.items():
        present = {c.lower(): c for c in df.columns}
        cols = [F.col(present[c.lower()]).cast(types[c.lower()]).alias(c) if c.lower() in present
                else F.lit(None).cast(types[c.lower()]).alias(c) for c in order]
        if source_column_name:
            cols = [F.lit(name).alias(source_column_name)] + cols
        parts.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _like_to_regex(pattern: str) -> str:
    out, escaped = [], False
    for ch in pattern:
        if escaped:
            out.append(re.escape(ch))
            escaped = False
        elif ch == "\\":
            escaped = True
        else:
            out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def relations_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                         schema_pattern: str | None = None,
                         source_column_name: str = "_source_relation") -> DataFrame:
    """Union of every catalog table (or temp view) whose name matches a LIKE pattern.

    Matching is case-insensitive; tables matching ``exclude`` are left out.
    With ``schema_pattern`` the tables of all matching schemas are searched,
    else those of the current schema. The catalog listing is metadata; the
    union reads each table once.
    """
    inc = re.compile(_like_to_regex(table_pattern), re.IGNORECASE)
    exc = re.compile(_like_to_regex(exclude), re.IGNORECASE) if exclude else None
    sch = re.compile(_like_to_regex(schema_pattern), re.IGNORECASE) if schema_pattern else None
    if sch:
        tables = [t for db in spark.catalog.listDatabases() if sch.match(db.name)
                  for t in spark.catalog.listTables(db.name) if not t.isTemporary]
    else:
        tables = spark.catalog.listTables()
    names = []
    for t in tables:
        if not inc.match(t.name) or (exc and exc.match(t.name)):
            continue
        names.append(t.name if t.isTemporary or not t.namespace else f"{t.namespace[0]}.{t.name}")
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    return union_relations({n: spark.table(n) for n in sorted(names)},
                           source_column_name=source_column_name)


def relations_by_prefix(spark: SparkSession, prefix: str, exclude: str = "",
                        schema: str | None = None,
                        source_column_name: str = "_source_relation") -> DataFrame:
    """Union of every catalog table whose name starts with ``prefix`` (case-insensitive)."""
    escaped = prefix.replace("%", "\\%").replace("_", "\\_")
    return relations_by_pattern(spark, escaped + "%", exclude, schema, source_column_name)


def star(df: DataFrame, except_: list[str] | None = None, prefix: str = "", suffix: str = "",
         relation_alias: str | None = None) -> DataFrame:
    """All columns but ``except_`` (case-insensitive), renamed prefix + name + suffix."""
    drop = {c.lower() for c in (except_ or [])}
    src = (lambda c: F.col(f"{relation_alias}.{c}")) if relation_alias else F.col
    return df.select(*[src(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in drop])


def nullcheck(df: DataFrame, columns: list[str]) -> DataFrame:
    """The listed string columns with exactly '' turned into NULL."""
    wanted = {c.lower() for c in columns}
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c.lower() in wanted else F.col(c)
                       for c in df.columns])


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Every string column with exactly '' turned into NULL; other columns unchanged."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def column_values(df: DataFrame, column: str, max_records: int | None = None,
                  rank_col: str = "rank_no", count_col: str = "row_count",
                  default: list | None = None) -> DataFrame:
    """Distinct values (NULL included) with counts, most frequent first.

    Ties go to the smaller value, NULL last. Counting is a partial
    aggregation; only distinct values reach the ordering, and ``max_records``
    keeps the top k.
    """
    freq = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    if default is not None:
        # When the column has no values at all, the defaults stand in (count 0).
        empty = df.limit(1).count() == 0
        if empty:
            dtype = df.schema[column].dataType
            freq = df.sparkSession.createDataFrame(
                [(v, 0) for v in default],
                T.StructType([T.StructField(column, dtype), T.StructField(count_col, T.LongType())]))
    order = [F.col(count_col).desc(), F.col(column).asc_nulls_last()]
    if max_records is None:
        # Any number of distinct values: rank them range-partitioned.
        ranked = rank_within_groups(freq, [], order, rank_col)
        return ranked.select(F.col(rank_col).cast("int").alias(rank_col), column, count_col)
    top = freq.orderBy(*order).limit(max_records)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), column, count_col)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b``; NULLs compare equal."""
    return a.subtract(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both; NULLs compare equal."""
    return a.intersect(b)


def key_text(c: Column, dtype: T.DataType) -> Column:
    """Text of a key part: dates as YYYY-MM-DD, integers in decimal, doubles plainly."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.regexp_replace(F.format_number(c, 15), ",", "")
    return c.cast("string")


def hash_value(column) -> Column:
    """MD5 of one value as text; NULL for NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.md5(c.cast("string"))


def surrogate_key(df: DataFrame, fields: list[str], name: str = "surrogate_key") -> DataFrame:
    """Add an MD5 key of the fields as text, NULL as '', joined with '-'."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(key_text(F.col(c), types[c]), F.lit("")) for c in fields]
    return df.withColumn(name, F.md5(F.concat_ws("-", *parts)))


def percentiles(df: DataFrame, group_by: list[str], column: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact interpolated percentiles per group (skew-safe ranking)."""
    return exact_quantiles(df, group_by, column, quantiles)


def with_group_quantile(df: DataFrame, partition_by: list[str], column: str, quantile: float,
                        name: str = "quantile") -> DataFrame:
    """Each row with the exact interpolated quantile of its partition (a window form).

    The quantile is computed per partition with the skew-safe ranking and
    joined back on the partition keys (NULL keys match), so no partition is
    sorted inside one task.
    """
    q = exact_quantiles(df, partition_by, column, {name: quantile})
    return null_safe_join(df, q, partition_by, "left")


def median(df: DataFrame, group_by: list[str], column: str) -> DataFrame:
    """Exact median per group."""
    return exact_quantiles(df, group_by, column, {"median": 0.5})


def approximate_percentiles(df: DataFrame, group_by: list[str], column: str,
                            quantiles: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per group with a bounded-memory sketch.

    The rank error is at most n / ``accuracy``; partial sketches merge, so a
    hot group never needs its values in one buffer.
    """
    qs = list(quantiles.values())
    agg = df.groupBy(*group_by).agg(F.percentile_approx(column, qs, accuracy).alias("_q"))
    return agg.select(*group_by, *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)])


def profile(df: DataFrame, columns: list[str] | None = None, sample_fraction: float | None = None,
            seed: int = 7) -> DataFrame:
    """Per column: rows, NULLs, distinct, min, max, mean and sample stddev.

    One aggregation pass computes every column's figures; ``stack`` turns the
    wide row into one row per column. Min and max are text of the typed
    value (timestamps with six fraction digits); mean and stddev only for
    numeric columns.
    """
    if sample_fraction is not None:
        df = df.sample(fraction=sample_fraction, seed=seed)
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        numeric = isinstance(f.dataType, T.NumericType)

        def text(x, dtype=f.dataType):
            if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                return F.date_format(x, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            return x.cast("string")

        aggs += [
            F.count(c).alias(f"_nn{i}"),
            F.count_distinct(c).alias(f"_nd{i}"),
            text(F.min(c)).alias(f"_mn{i}"),
            text(F.max(c)).alias(f"_mx{i}"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"_av{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"_sd{i}"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', _nn{i}, _nd{i}, _mn{i}, _mx{i}, _av{i}, _sd{i}"
                      for i, f in enumerate(fields))
    return wide.selectExpr(
        f"stack({len(fields)}, {stack}) AS (column_name, _nn, distinct_count, min_value, max_value, mean, stddev)",
        "_rows").select(
        "column_name", F.col("_rows").alias("row_count"),
        (F.col("_rows") - F.col("_nn")).alias("null_count"), "distinct_count", "min_value",
        "max_value", F.col("mean").cast("double"), F.col("stddev").cast("double"))
