"""Reference SQL (DuckDB dialect) for the incremental-load jobs."""

from strata.plans.warehouse_sql import BRONZE_LOAN_TRANSACTIONS_SQL

_FILE_DAY = "TRY_CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) AS DATE)"

KEYED_UPSERT_SQL = f"""
WITH t AS (SELECT * FROM loan_trx WHERE {_FILE_DAY} BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'),
b AS (SELECT * FROM loan_trx WHERE {_FILE_DAY} BETWEEN DATE '2024-02-20' AND DATE '2024-03-31')
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.date IS NOT DISTINCT FROM t.date AND b.customerId IS NOT DISTINCT FROM t.customerId
                    AND b.paymentPeriod IS NOT DISTINCT FROM t.paymentPeriod)
UNION ALL SELECT * FROM b
"""

PUBLISH_LAYER_TABLE_SQL = BRONZE_LOAN_TRANSACTIONS_SQL

INSERT_BY_PERIOD_LOANS_SQL = """
SELECT * FROM loan_trx
WHERE emitted_at > TIMESTAMP '2024-01-01 00:00:00'
  AND emitted_at < TIMESTAMP '2024-04-15 00:00:00' - INTERVAL 1 MILLISECOND
"""
