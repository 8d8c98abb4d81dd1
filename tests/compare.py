"""Compare a Spark DataFrame with the result of DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

FEEDS_AND_TABLES = ["customer_cdc", "customer_drivers", "loan_trx", "roster_responses",
                    "customer", "orders", "lineitem", "supplier", "nation", "region", "part"]


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS_AND_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            # Values were rounded to 6 decimals; allow one step across a rounding edge.
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2.5e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, sql: str, root: str) -> None:
    """The Spark result and the SQL result are equal as multisets of rows."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
