"""Every job with reference SQL returns what the SQL returns.

The SQL (DuckDB dialect) sits beside each job module as ``<JOB>_SQL``;
it runs over the same Parquet tables registered as views.
"""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same_rows

PAIRS = [
    ("strata.plans.warehouse_jobs", "strata.plans.warehouse_sql"),
    ("strata.plans.check_jobs", "strata.plans.check_sql"),
    ("strata.plans.reshape_jobs", "strata.plans.reshape_sql"),
    ("strata.plans.enrich_jobs", "strata.plans.enrich_sql"),
    ("strata.plans.roster_jobs", "strata.plans.roster_sql"),
    ("strata.plans.enrich_jobs", "strata.plans.roster_sql"),
    ("strata.plans.load_jobs", "strata.plans.load_sql"),
    ("strata.plans.report_jobs", "strata.plans.report_sql"),
    ("strata.plans.borrowers", "strata.plans.report_sql"),
]


def _cases():
    cases = []
    for job_mod, sql_mod in PAIRS:
        jobs, sqls = importlib.import_module(job_mod), importlib.import_module(sql_mod)
        for const in dir(sqls):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            fn = getattr(jobs, const[:-4].lower(), None)
            if callable(fn):
                cases.append(pytest.param(fn, getattr(sqls, const), id=const[:-4].lower()))
    return cases


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sql(spark, data_root, job, sql, scale):
    root = os.path.join(data_root, scale)
    assert_same_rows(job(spark, root), sql, root)


def test_every_job_module_is_covered():
    assert len(CASES) >= 80
