"""Physical-plan properties: filters reach the scan, no Python in the hot path,
no cartesian products, partition pruning on date-partitioned tables."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import os

import pytest

from strata.plans import models as M
from strata.plans import warehouse as W
from strata.plans.erasure import register_requests, without_erased
from strata.session import new_run_dir
from strata.sources.feeds import number_loads, read_table

JOB_MODULES = ["strata.plans.warehouse_jobs", "strata.plans.check_jobs", "strata.plans.reshape_jobs",
               "strata.plans.enrich_jobs", "strata.plans.roster_jobs", "strata.plans.report_jobs",
               "strata.plans.borrowers"]
# Jobs that write tables or cut lineage first; their returned plans read what they wrote.
SKIP = {"warehouse_checks", "rerun_past_day", "run_check_suite"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    out = []
    for name in JOB_MODULES:
        mod = importlib.import_module(name)
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == name and not fname.startswith("_") and fname not in SKIP:
                params = list(inspect.signature(fn).parameters)
                if params[:2] in (["spark", "root"], ["spark", "source_root"]):
                    out.append(pytest.param(fn, id=fname))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_no_python_udf_and_no_cartesian_product(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
               "CartesianProduct", "BroadcastNestedLoopJoin"):
        if op == "BroadcastNestedLoopJoin" and job.__name__ in ("fiscal_year_dates", "fiscal_periods"):
            continue  # the fiscal-year range join is against a handful of calendar years
        assert op not in plan, f"{op} in plan of {job.__name__}"


def test_day_filter_reaches_the_scan(spark, data_root):
    feeds = W.load_feeds(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(M.clean_loans(feeds.loans, dt.date(2024, 3, 15)))
    pushed = [line.split("PushedFilters: ")[1] for line in plan.splitlines()
              if "FileScan parquet [date" in line][0]
    assert "EqualTo(date,2024-03-15)" in pushed


def test_silver_reads_prune_date_partitions(spark, data_root):
    from pyspark.sql import functions as F
    feeds = W.load_feeds(spark, os.path.join(data_root, "sf0.001"))
    wh = new_run_dir(spark, "test_prune")
    tables = W.backfill(spark, feeds, dt.date(2024, 1, 1), dt.date(2024, 1, 31), wh)
    plan = _plan(tables["loan_transactions"].where(F.col("date") == F.lit(dt.date(2024, 1, 5))))
    assert "PartitionFilters: [isnotnull(date" in plan and "(date#" in plan


def test_projection_is_pruned_at_the_scan(spark, data_root):
    from strata.plans import check_jobs
    plan = _plan(check_jobs.range_check(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<health_score:int,record_id:string>" in scan


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to be broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_files_loaded_late_do_not_land_whole_in_one_task(spark, data_root, large_tables):
    loans = read_table(spark, os.path.join(data_root, "sf0.001"), "loan_trx")
    plan = _plan(W.lines_changed_since(loans, ["customerId", "date"], dt.datetime(2024, 3, 16, 6)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_loads_are_numbered_without_sorting_the_rows(spark, data_root):
    plan = _plan(number_loads(read_table(spark, os.path.join(data_root, "sf0.001"), "loan_trx")))
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan and "rangepartitioning" not in plan


def test_erasure_does_not_shuffle_the_rows(spark, data_root, large_tables):
    warehouse = new_run_dir(spark, "test_erasure_plan")
    loans = read_table(spark, os.path.join(data_root, "sf0.001"), "loan_trx")
    register_requests(spark, loans.limit(5), warehouse)
    assert "Exchange hashpartitioning" not in _plan(without_erased(spark, loans, warehouse))
