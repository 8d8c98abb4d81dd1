"""Late loads restate only the days they affect, and leave gold as a full rebuild would.

The feeds of the first test are made up.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators.tables import current_version, read_table
from strata.plans import warehouse as W
from strata.session import new_run_dir
from strata.sources.feeds import landing_schema

START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 6)
BUILT = dt.datetime(2024, 1, 7, 6)


def _land(spark, folder, feed, lines):
    """Write ``lines`` as (file day, hours after the build or None, feed values)."""
    rows = []
    for i, (day, late, values) in enumerate(lines):
        at = BUILT + dt.timedelta(hours=late) if late is not None else dt.datetime(2024, 1, day + 1, 1)
        rows.append((*values, f"s3://raw/{feed}_2024-01-{day:02}.csv", at, f"{feed}{i}"))
    spark.createDataFrame(rows, landing_schema(feed)).write.mode("overwrite").parquet(f"{folder}/{feed}.parquet")


def test_only_affected_days_are_computed_again(spark, tmp_path):
    root, days = str(tmp_path), range(1, 7)

    def customer(day, name, gender, phone="1"):
        return dt.date(2024, 1, day), name, "F", "L", phone, None, gender, None, True

    loans = [(d, None, (dt.date(2024, 1, d), who, 12, 2000.0, "USD", "ONLINE", 0.1)) for d in days for who in ("A", "B")]
    drivers = [(d, None, (dt.date(2024, 1, d), who, 900.0, 500, 1.0, "SME")) for d in days for who in ("A", "B")]
    people = [(1, None, customer(1, "A", "Male")), (1, None, customer(1, "B", "Male")), (5, None, customer(5, "A", "Male"))]

    def suspects(more_loans=(), more_people=()):
        _land(spark, root, "loan_trx", [*loans, *more_loans])
        _land(spark, root, "customer_drivers", drivers)
        _land(spark, root, "customer_cdc", [*people, *more_people])
        return [day.day for day in W.days_to_restate(spark, root, BUILT, START, END)]

    assert suspects() == []
    again = [(2, 30, values) for day, _, values in loans if day == 2]
    assert suspects(again) == []
    assert suspects([*again, (2, 30, (dt.date(2024, 1, 1), "B", 24, 3000.0, "EUR", "AGENT", 0.2))]) == [1]
    # A late change of gender counts until the customer's next version, a new phone number never.
    assert suspects((), [(3, 5, customer(3, "A", "Female"))]) == [3, 4]
    assert suspects((), [(3, 5, customer(3, "B", "Female"))]) == [3, 4, 5, 6]
    assert suspects((), [(1, 5, customer(1, "A", "Male", "2")), (1, 5, customer(1, "B", "Male", "2"))]) == []


def test_restated_gold_equals_a_full_rebuild(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    start, end, built = dt.date(2024, 1, 1), dt.date(2024, 3, 31), dt.datetime(2024, 3, 16, 6)
    standing, rebuilt = new_run_dir(spark, "standing"), new_run_dir(spark, "rebuilt")
    W.build_gold(spark, W.load_feeds(spark, root, before=built), start, end, standing)
    assert W.restate_gold(spark, root, built, start, end, standing).count() > 0
    W.build_gold(spark, W.load_feeds(spark, root), start, end, rebuilt)
    for table in (W.GOLD_ENRICHED, W.GOLD_AGG):
        # Sums of doubles depend on their order in the last digits.
        a, b = [t.select(*[F.round(c, 6).alias(c) if kind == "double" else c for c, kind in t.dtypes])
                for t in (read_table(spark, f"{wh}/{table}") for wh in (standing, rebuilt))]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
    version = current_version(spark, f"{standing}/{W.GOLD_ENRICHED}")
    assert W.restate_gold(spark, root, dt.datetime(2025, 1, 1), start, end, standing).count() == 0
    assert current_version(spark, f"{standing}/{W.GOLD_ENRICHED}") == version
