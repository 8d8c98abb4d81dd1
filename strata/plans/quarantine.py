"""Load the feeds into silver, but hold back rows that fail a column check.

Every row of a feed's current load goes to one of two tables: the silver table,
cleaned, or ``quarantine/<feed>``, whole and with its failures. Silver tables are
checked while they are written. Both are rebuilt by each run, so a second run
holds nothing back twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.suite import Check, append_results, row_violation, write_checked
from strata.operators.tables import write_version
from strata.plans import models as M
from strata.plans.warehouse import CHECK_RESULTS, SILVER_DRIVERS, SILVER_LOANS, WAREHOUSE_SUITE
from strata.sources.feeds import current_load, read_table

SILVER_CHANGES = "silver/customer_changes"

# Bounds as in the tests of the silver tables, but on raw values: scores below 100 and amounts below 1000 pass,
# as silver raises them.
FEED_CHECKS = [
    Check("customer_cdc", "firstName", "not_null"),
    Check("customer_cdc", "lastName", "not_null"),
    Check("customer_drivers", "monthly_salary", "between", {"min_value": 600, "max_value": 150000}),
    Check("customer_drivers", "health_score", "between", {"max_value": 900}),
    Check("loan_trx", "paymentPeriod", "between", {"min_value": 12}),
    Check("loan_trx", "interest_rate", "between", {"min_value": 0.05}),
]

# Per feed: silver table, the model whose tests it has to pass, and how its rows are cleaned.
SILVER = {
    "customer_cdc": (SILVER_CHANGES, "customer_information", lambda rows: M.customer_batch(M.bronze_customer_cdc(rows))),
    "customer_drivers": (SILVER_DRIVERS, "daily_customer_drivers", lambda rows: M.clean_drivers(M.bronze_customer_drivers(rows))),
    "loan_trx": (SILVER_LOANS, "loan_transactions", lambda rows: M.clean_loans(M.bronze_loan_transactions(rows))),
}


def failures(checks: list[Check]) -> Column:
    """Failed columns of a row, with the number that failed (NULL for text)."""
    each = [F.when(row_violation(c), F.struct(
        F.lit(c.column).alias("column_name"),
        (F.lit(None) if c.test == "not_null" else F.col(c.column)).cast("double").alias("value"))) for c in checks]
    return F.array_compact(F.array(*each))


def load_checked(spark: SparkSession, source_root: str, warehouse: str) -> DataFrame:
    """Fill the silver and quarantine tables; one row per quarantined row and failed column."""
    reasons = []
    for feed, (silver, model, clean) in SILVER.items():
        checks = [c for c in FEED_CHECKS if c.table == feed]
        rows = current_load(read_table(spark, source_root, feed)).withColumn("failures", failures(checks)).persist()
        suite = [c for c in WAREHOUSE_SUITE if c.table == model and row_violation(c) is not None]
        _, statuses = write_checked(spark, clean(rows.where(F.size("failures") == 0)), f"{warehouse}/{silver}", model, suite, "date")
        append_results(spark, statuses.drop("severity"), f"{warehouse}/{CHECK_RESULTS}")
        held = write_version(spark, rows.where(F.size("failures") > 0), f"{warehouse}/quarantine/{feed}")
        rows.unpersist()
        reasons.append(held.select(F.lit(feed).alias("feed"), "record_id", F.inline("failures"), "date",
                                   F.col("customerId").alias("customerid")))
    return reduce(DataFrame.unionByName, reasons).select("feed", "record_id", "column_name", "date", "customerid", "value")
