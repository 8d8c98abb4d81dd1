"""Tables that change in one step: moved keys, interrupted writes, partition types, month ends and undated loans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from strata.operators.periods import insert_by_period
from strata.operators.tables import read_table, write_version
from strata.plans import models as M
from strata.streaming import ingest

SCHEMA = "k int, part string, v int"


def rows_of(table):
    return sorted((tuple(r) for r in table.select("k", "part", "v").collect()), key=repr)


def test_replaced_partitions_can_end_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    write_version(spark, spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 1)], SCHEMA), path, "part")
    got = write_version(spark, spark.createDataFrame([(4, "a", 2)], SCHEMA), path, "part", ["b"])
    assert rows_of(got) == [(3, "c", 1), (4, "a", 2)]
    assert write_version(spark, got.limit(0), path, "part").count() == 0


def test_monthly_slices_from_the_last_day_of_a_month(spark, tmp_path):
    rows = [(i, dt.datetime(2024, 1, 31, 12) + dt.timedelta(days=i)) for i in range(1, 100)]
    source, path = spark.createDataFrame(rows, "id int, at timestamp_ntz"), os.path.join(tmp_path, "t")
    start, stop = dt.datetime(2024, 1, 31), dt.datetime(2024, 6, 1)
    for slices in (1, 1, None):
        got = insert_by_period(spark, source, path, "at", start, stop, "month", max_slices=slices)
    assert sorted(r.id for r in got.collect()) == list(range(1, 100))


def test_undated_loans_of_one_load_in_two_parts_all_stay(spark, tmp_path):
    schema = ("date date, customerId string, paymentPeriod int, loanAmount double, currencyType string, evaluationChannel string, "
              "interest_rate double, source_file string, emitted_at timestamp_ntz, record_id string")
    for part in range(2):
        at = dt.datetime(2024, 1, 2, 6, part)
        rows = [(day, "A", 12, 5000.0 + part, "USD", "ONLINE", 0.1, "loans_2024-01-01.csv", at, f"{part}{day}")
                for day in (None, dt.date(2024, 1, 1))]
        ingest.apply_loan_batch(spark, spark.createDataFrame(rows, schema), str(tmp_path / "loans"))
    got = read_table(spark, str(tmp_path / "loans")).select(*M.LOAN_COLUMNS).collect()
    assert sorted((str(r.date), r.loanamount) for r in got) == [(d, a) for d in ("2024-01-01", "None") for a in (5000.0, 5001.0)]
