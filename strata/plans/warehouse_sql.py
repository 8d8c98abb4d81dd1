"""Reference SQL (DuckDB dialect) for the warehouse jobs, used by the tests.

Each constant states what one job returns, written independently of the
Spark plan, over views named after the landing tables.
"""

# Current load of each feed: rows of each file's latest load, one per record.
CURRENT_LOAD_CTES = """
loan_cur AS (
  SELECT DISTINCT ON (record_id) l.* FROM loan_trx l
  JOIN (SELECT source_file, max(emitted_at) m FROM loan_trx GROUP BY 1) f USING (source_file)
  WHERE l.emitted_at > f.m - INTERVAL 12 HOUR),
drv_cur AS (
  SELECT DISTINCT ON (record_id) d.* FROM customer_drivers d
  JOIN (SELECT source_file, max(emitted_at) m FROM customer_drivers GROUP BY 1) f USING (source_file)
  WHERE d.emitted_at > f.m - INTERVAL 12 HOUR),
cus_cur AS (
  SELECT DISTINCT ON (record_id) c.* FROM customer_cdc c
  JOIN (SELECT source_file, max(emitted_at) m FROM customer_cdc GROUP BY 1) f USING (source_file)
  WHERE c.emitted_at > f.m - INTERVAL 12 HOUR)
"""

_CLEAN_DRIVERS = """
drv AS (
  SELECT date, customerId AS customerid,
         coalesce(monthly_salary, 1500.0) AS monthlysalary,
         CASE WHEN health_score IS NULL OR health_score < 100 THEN 100 ELSE health_score END AS healthscore,
         coalesce(current_debt, 0.0) AS currentdebt,
         CASE WHEN category IS NULL OR category = '' THEN 'NOT-CLASSIFIED' ELSE category END AS category,
         coalesce(health_score < 100, false) AS isriskycustomer
  FROM drv_cur)
"""

_CLEAN_LOANS = """
loans AS (
  SELECT date, customerId AS customerid, paymentPeriod AS paymentperiod,
         CASE WHEN loanAmount < 1000 THEN 1000.0 ELSE loanAmount END AS loanamount,
         currencyType AS currencytype, evaluationChannel AS evaluationchannel,
         interest_rate AS interestrate
  FROM loan_cur)
"""

# Loans of every day paired with same-day drivers and the customer rows of the
# latest change date on or before the loan's day.
ENRICHED_LOANS_SQL = f"""
WITH {CURRENT_LOAD_CTES}, {_CLEAN_DRIVERS}, {_CLEAN_LOANS},
asof_dates AS (
  SELECT l.customerid, l.date, max(c.date) AS cdate
  FROM (SELECT DISTINCT customerid, date FROM loans) l
  JOIN cus_cur c ON c.customerId = l.customerid AND c.date <= l.date
  GROUP BY 1, 2),
genders AS (
  SELECT a.customerid, a.date, c.gender FROM asof_dates a
  JOIN cus_cur c ON c.customerId = a.customerid AND c.date = a.cdate)
SELECT l.date, l.customerid, l.paymentperiod, l.loanamount, l.currencytype, l.evaluationchannel,
       l.interestrate, g.gender, d.monthlysalary, d.healthscore, d.currentdebt, d.category,
       d.isriskycustomer
FROM loans l
JOIN drv d ON d.date = l.date AND d.customerid = l.customerid
LEFT JOIN genders g ON g.customerid = l.customerid AND g.date = l.date
"""

AGG_LOAN_TRANSACTIONS_SQL = f"""
SELECT date, paymentperiod, evaluationchannel, category, currencytype, gender,
       sum(loanamount) AS sum_loanamount, avg(loanamount) AS avg_loanamount,
       sum(currentdebt) AS sum_currentdebt, avg(currentdebt) AS avg_currentdebt,
       max(interestrate) AS max_interestrate, min(interestrate) AS min_interestrate,
       avg(interestrate) AS avg_interestrate, avg(healthscore) AS health_score,
       avg(monthlysalary) AS monthly_salary
FROM ({ENRICHED_LOANS_SQL}) e
GROUP BY ALL
"""

LOANS_WITH_DRIVERS_SQL = f"SELECT * FROM ({ENRICHED_LOANS_SQL}) e WHERE date = DATE '2024-03-15'"

BACKFILL_LOANS_WITH_DRIVERS_SQL = ENRICHED_LOANS_SQL

BACKFILL_LOAN_AGGREGATES_SQL = AGG_LOAN_TRANSACTIONS_SQL

# One day on empty targets: customers are that day's batch only.
WAREHOUSE_DAILY_RUN_SQL = f"""
WITH {CURRENT_LOAD_CTES}, {_CLEAN_DRIVERS}, {_CLEAN_LOANS}
SELECT l.date, l.paymentperiod, l.evaluationchannel, d.category, l.currencytype, c.gender,
       sum(l.loanamount) AS sum_loanamount, avg(l.loanamount) AS avg_loanamount,
       sum(d.currentdebt) AS sum_currentdebt, avg(d.currentdebt) AS avg_currentdebt,
       max(l.interestrate) AS max_interestrate, min(l.interestrate) AS min_interestrate,
       avg(l.interestrate) AS avg_interestrate, avg(d.healthscore) AS health_score,
       avg(d.monthlysalary) AS monthly_salary
FROM loans l
JOIN drv d ON d.date = l.date AND d.customerid = l.customerid
LEFT JOIN (SELECT customerId, gender FROM cus_cur WHERE date = DATE '2024-03-15') c
  ON c.customerId = l.customerid
WHERE l.date = DATE '2024-03-15'
GROUP BY ALL
"""

BRONZE_CUSTOMER_CDC_SQL = """
SELECT date, customerId AS customerid, firstName AS firstname, lastName AS lastname, phone, email,
       gender, address, is_active FROM customer_cdc
"""

BRONZE_CUSTOMER_DRIVERS_SQL = """
SELECT date, customerId AS customerid, CAST(monthly_salary AS DOUBLE) AS monthly_salary,
       health_score, current_debt, category FROM customer_drivers
"""

BRONZE_LOAN_TRANSACTIONS_SQL = """
SELECT date, customerId AS customerid, paymentPeriod AS paymentperiod, loanAmount AS loanamount,
       currencyType AS currencytype, evaluationChannel AS evaluationchannel,
       interest_rate AS interestrate FROM loan_trx
"""

_CUSTOMER_SELECT = """date, customerId AS customerid, firstName AS firstname, lastName AS lastname,
       phone, email, gender, address, is_active"""

CUSTOMER_CURRENT_STATE_SQL = f"""
WITH {CURRENT_LOAD_CTES}
SELECT {_CUSTOMER_SELECT} FROM cus_cur c
WHERE date = (SELECT max(date) FROM cus_cur c2 WHERE c2.customerId = c.customerId)
"""

RERUN_PAST_DAY_SQL = f"""
WITH {CURRENT_LOAD_CTES},
rerun AS (SELECT * FROM cus_cur WHERE date = DATE '2024-02-10')
SELECT {_CUSTOMER_SELECT} FROM rerun
UNION ALL
SELECT {_CUSTOMER_SELECT} FROM cus_cur c
WHERE date = (SELECT max(date) FROM cus_cur c2 WHERE c2.customerId = c.customerId)
  AND customerId NOT IN (SELECT customerId FROM rerun)
"""

DAILY_CUSTOMER_DRIVERS_SQL = f"""
WITH {CURRENT_LOAD_CTES}, {_CLEAN_DRIVERS}
SELECT * FROM drv WHERE date = DATE '2024-03-15'
"""

CURRENT_DRIVERS_BY_CATEGORY_SQL = f"""
WITH {CURRENT_LOAD_CTES}, {_CLEAN_DRIVERS},
loaded AS (SELECT * FROM drv WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
SELECT l.* FROM loaded l
JOIN (SELECT customerid, max(date) AS date FROM loaded GROUP BY 1) m ON m.customerid = l.customerid AND m.date = l.date
"""

SILVER_LOAN_TRANSACTIONS_SQL = f"""
WITH {CURRENT_LOAD_CTES}, {_CLEAN_LOANS}
SELECT * FROM loans WHERE date = DATE '2024-03-15'
"""

CUSTOMER_VALIDITY_RANGES_SQL = f"""
WITH {CURRENT_LOAD_CTES},
d AS (SELECT DISTINCT customerId, date FROM cus_cur),
r AS (SELECT customerId, date, lead(date) OVER (PARTITION BY customerId ORDER BY date) AS valid_to FROM d)
SELECT c.customerId AS customerid, c.date AS valid_from, r.valid_to, c.gender, c.is_active
FROM cus_cur c JOIN r ON r.customerId = c.customerId AND r.date = c.date
"""

RECONCILE_AGGREGATES_SQL = f"""
WITH {CURRENT_LOAD_CTES},
a AS (SELECT date, sum(loanAmount) AS a FROM loan_trx GROUP BY 1),
b AS (SELECT date, sum(loanAmount) AS b FROM loan_cur GROUP BY 1),
j AS (SELECT coalesce(a.date, b.date) AS date, coalesce(a.a, 0) AS a, coalesce(b.b, 0) AS b
      FROM a FULL JOIN b ON a.date = b.date)
SELECT date, a, b FROM j WHERE a > 0 AND abs(a - b) / a > 0.001
"""

WAREHOUSE_CHECKS_SQL = f"""
WITH {CURRENT_LOAD_CTES}, {_CLEAN_DRIVERS}, {_CLEAN_LOANS},
cust AS (SELECT customerId AS customerid, firstName AS firstname, lastName AS lastname FROM cus_cur c
         WHERE date = (SELECT max(date) FROM cus_cur c2 WHERE c2.customerId = c.customerId)),
gold AS ({ENRICHED_LOANS_SQL}),
t AS (
SELECT 'customer_information' AS table_name, 'customerid' AS column_name, 'unique' AS test,
       (SELECT count(*) FROM (SELECT customerid FROM cust WHERE customerid IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'customer_information', 'customerid', 'not_null', (SELECT count(*) FROM cust WHERE customerid IS NULL)
UNION ALL SELECT 'customer_information', 'firstname', 'not_null', (SELECT count(*) FROM cust WHERE firstname IS NULL)
UNION ALL SELECT 'customer_information', 'lastname', 'not_null', (SELECT count(*) FROM cust WHERE lastname IS NULL)
UNION ALL SELECT 'daily_customer_drivers', 'customerid', 'unique',
       (SELECT count(*) FROM (SELECT customerid FROM drv GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'daily_customer_drivers', 'customerid', 'not_null', (SELECT count(*) FROM drv WHERE customerid IS NULL)
UNION ALL SELECT 'daily_customer_drivers', 'monthlysalary', 'between',
       (SELECT count(*) FROM drv WHERE monthlysalary < 600 OR monthlysalary > 150000)
UNION ALL SELECT 'daily_customer_drivers', 'healthscore', 'between',
       (SELECT count(*) FROM drv WHERE healthscore < 100 OR healthscore > 900)
UNION ALL SELECT 'loan_transactions', 'customerid', 'unique',
       (SELECT count(*) FROM (SELECT customerid FROM loans GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'loan_transactions', 'customerid', 'not_null', (SELECT count(*) FROM loans WHERE customerid IS NULL)
UNION ALL SELECT 'loan_transactions', 'paymentperiod', 'between', (SELECT count(*) FROM loans WHERE paymentperiod < 12)
UNION ALL SELECT 'loan_transactions', 'loanamount', 'between', (SELECT count(*) FROM loans WHERE loanamount < 1000)
UNION ALL SELECT 'loan_transactions', 'interestrate', 'between', (SELECT count(*) FROM loans WHERE interestrate < 0.05)
UNION ALL SELECT 'loan_transactions_w_drivers', 'customerid', 'unique',
       (SELECT count(*) FROM (SELECT customerid FROM gold GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'loan_transactions_w_drivers', 'customerid', 'not_null', (SELECT count(*) FROM gold WHERE customerid IS NULL))
SELECT table_name, column_name, test, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t
"""

LOAN_EXPOSURE_BY_RISK_SQL = f"""
WITH {CURRENT_LOAD_CTES}, {_CLEAN_DRIVERS}, {_CLEAN_LOANS},
profiled AS (
  SELECT l.*, d.isriskycustomer, d.currentdebt
  FROM loans l JOIN (SELECT date, customerid, bool_or(isriskycustomer) AS isriskycustomer, max(currentdebt) AS currentdebt
                     FROM drv GROUP BY ALL) d ON d.date = l.date AND d.customerid = l.customerid)
SELECT date, evaluationchannel,
       count(*) FILTER (WHERE isriskycustomer) AS risky_loans,
       count(*) FILTER (WHERE NOT isriskycustomer) AS other_loans,
       sum(loanamount) FILTER (WHERE isriskycustomer) AS risky_amount,
       sum(loanamount) FILTER (WHERE NOT isriskycustomer) AS other_amount,
       sum(currentdebt) FILTER (WHERE isriskycustomer) AS risky_debt,
       coalesce(sum(loanamount) FILTER (WHERE isriskycustomer), 0)
         / nullif(coalesce(sum(loanamount) FILTER (WHERE isriskycustomer), 0)
                  + coalesce(sum(loanamount) FILTER (WHERE NOT isriskycustomer), 0), 0) AS risky_share
FROM profiled
GROUP BY ALL
"""

LATE_LINE_REPORT_SQL = f"""
WITH {CURRENT_LOAD_CTES},
u AS (
  SELECT 'customer_cdc' AS feed, date, source_file FROM cus_cur
  UNION ALL SELECT 'customer_drivers', date, source_file FROM drv_cur
  UNION ALL SELECT 'loan_trx', date, source_file FROM loan_cur),
d AS (SELECT feed, date,
             TRY_CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.csv$', 1) AS DATE) AS file_day FROM u)
SELECT feed, file_day, count(*) AS lines, count(*) FILTER (WHERE file_day - date > 0) AS late_lines,
       coalesce(max(file_day - date) FILTER (WHERE file_day - date > 0), 0) AS max_days_late
FROM d GROUP BY ALL
"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH {CURRENT_LOAD_CTES},
d AS (SELECT DISTINCT customerId, date FROM cus_cur),
r AS (SELECT customerId, date, lead(date) OVER (PARTITION BY customerId ORDER BY date) AS valid_to FROM d)
SELECT c.customerId AS customerid, c.date AS valid_from, r.valid_to, r.valid_to IS NULL AS is_current,
       firstName AS firstname, lastName AS lastname, phone, email, gender, address, is_active
FROM cus_cur c JOIN r ON r.customerId = c.customerId AND r.date = c.date
"""

DRIVER_COVERAGE_GAPS_SQL = f"""
WITH {CURRENT_LOAD_CTES}, {_CLEAN_DRIVERS}, {_CLEAN_LOANS}
SELECT l.date, l.evaluationchannel, count(*) AS loans, sum(l.loanamount) AS amount
FROM loans l
WHERE l.date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND NOT EXISTS (SELECT 1 FROM drv d WHERE d.date = l.date AND d.customerid = l.customerid)
GROUP BY ALL
"""

LOAN_RATE_OUTLIERS_SQL = """
WITH m AS (SELECT paymentPeriod, evaluationChannel, quantile_cont(interest_rate, 0.5) AS median_rate
           FROM loan_trx GROUP BY ALL)
SELECT l.record_id, l.paymentPeriod, l.evaluationChannel, l.interest_rate, m.median_rate
FROM loan_trx l JOIN m ON l.paymentPeriod IS NOT DISTINCT FROM m.paymentPeriod
                     AND l.evaluationChannel IS NOT DISTINCT FROM m.evaluationChannel
WHERE abs(l.interest_rate - m.median_rate) > 0.5 * m.median_rate
"""

FILE_LOAD_TIMELINE_SQL = """
WITH u AS (
  SELECT 'customer_cdc' AS feed, source_file, emitted_at, record_id FROM customer_cdc
  UNION ALL SELECT 'customer_drivers', source_file, emitted_at, record_id FROM customer_drivers
  UNION ALL SELECT 'loan_trx', source_file, emitted_at, record_id FROM loan_trx),
g AS (SELECT *, CASE WHEN emitted_at > lag(emitted_at) OVER w + INTERVAL 12 HOUR
                     OR lag(emitted_at) OVER w IS NULL THEN 1 ELSE 0 END AS brk
      FROM u WINDOW w AS (PARTITION BY feed, source_file ORDER BY emitted_at, record_id)),
n AS (SELECT *, sum(brk) OVER (PARTITION BY feed, source_file ORDER BY emitted_at, record_id
                               ROWS UNBOUNDED PRECEDING) AS load_no FROM g),
l AS (SELECT feed, source_file, load_no, min(emitted_at) AS first_emitted, max(emitted_at) AS last_emitted,
             count(*) AS rows, count(DISTINCT record_id) AS records FROM n GROUP BY ALL)
SELECT feed, source_file, CAST(load_no AS INTEGER) AS load_no, first_emitted, last_emitted, rows, records,
       load_no = max(load_no) OVER (PARTITION BY feed, source_file) AS is_current
FROM l
"""

CUSTOMER_ACTIVITY_CHANGES_SQL = f"""
WITH {CURRENT_LOAD_CTES},
v AS (SELECT customerId, date, bool_or(is_active) AS active FROM cus_cur GROUP BY 1, 2),
p AS (SELECT *, last_value(active IGNORE NULLS) OVER (PARTITION BY customerId ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
             row_number() OVER (PARTITION BY customerId ORDER BY date) = 1 AS first FROM v)
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) FILTER (WHERE first) AS new_customers,
       count(*) FILTER (WHERE NOT first AND prev AND NOT active) AS deactivated,
       count(*) FILTER (WHERE NOT first AND NOT prev AND active) AS reactivated
FROM p GROUP BY 1
"""

_FEED_TABLES = ("customer_cdc", "customer_drivers", "loan_trx")

# What each run saw: per run, the current load at its time of the days it covered. Files are
# renamed per run, so that the current load of all runs' rows together drops none of them.
_SEEN_PER_RUN = ", ".join(f"""
{table} AS (
  SELECT x.* REPLACE (x.source_file || r.t AS source_file)
  FROM runs r JOIN main.{table} x ON x.emitted_at < r.t AND x.date BETWEEN r.first_day AND r.last_day
  JOIN (SELECT r.t, source_file, max(emitted_at) AS m FROM runs r JOIN main.{table} y ON y.emitted_at < r.t GROUP BY 1, 2) f
    ON f.t = r.t AND f.source_file = x.source_file
  WHERE x.emitted_at > f.m - INTERVAL 12 HOUR)""" for table in _FEED_TABLES)

NIGHTLY_RUNS_STANDING_WAREHOUSE_SQL = f"""
WITH runs(t, first_day, last_day) AS (VALUES
  (TIMESTAMP '2024-03-29 06:00:00', DATE '2024-01-01', DATE '2024-03-28'),
  (TIMESTAMP '2024-03-30 06:00:00', DATE '2024-03-29', DATE '2024-03-29'),
  (TIMESTAMP '2024-03-31 06:00:00', DATE '2024-03-30', DATE '2024-03-30'),
  (TIMESTAMP '2024-04-01 06:00:00', DATE '2024-03-31', DATE '2024-03-31')),
{_SEEN_PER_RUN}
SELECT * FROM ({ENRICHED_LOANS_SQL}) e
"""

_SEEN_AT_FIRST = ", ".join(
    f"{table} AS (SELECT * FROM main.{table} WHERE emitted_at < TIMESTAMP '2024-03-16 06:00:00')" for table in _FEED_TABLES)

RESTATE_GOLD_AFTER_LATE_LOADS_SQL = f"""
WITH old AS (WITH {_SEEN_AT_FIRST} SELECT * FROM ({ENRICHED_LOANS_SQL}) e),
new AS ({ENRICHED_LOANS_SQL}),
changed AS (SELECT date FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new)
            UNION SELECT date FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old)),
b AS (SELECT date, count(*) AS n, sum(coalesce(loanamount, 0)) AS amount FROM old GROUP BY 1),
a AS (SELECT date, count(*) AS n, sum(coalesce(loanamount, 0)) AS amount FROM new GROUP BY 1)
SELECT date, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       coalesce(b.amount, 0.0) AS amount_before, coalesce(a.amount, 0.0) AS amount_after
FROM changed LEFT JOIN b USING (date) LEFT JOIN a USING (date)
"""

QUARANTINE_FAILING_ROWS_SQL = f"""
WITH {CURRENT_LOAD_CTES}
SELECT 'customer_cdc' AS feed, record_id, 'firstName' AS column_name, date, customerId AS customerid, NULL::DOUBLE AS value
FROM cus_cur WHERE firstName IS NULL
UNION ALL SELECT 'customer_cdc', record_id, 'lastName', date, customerId, NULL FROM cus_cur WHERE lastName IS NULL
UNION ALL SELECT 'customer_drivers', record_id, 'monthly_salary', date, customerId, monthly_salary
FROM drv_cur WHERE monthly_salary NOT BETWEEN 600 AND 150000
UNION ALL SELECT 'customer_drivers', record_id, 'health_score', date, customerId, health_score FROM drv_cur WHERE health_score > 900
UNION ALL SELECT 'loan_trx', record_id, 'paymentPeriod', date, customerId, paymentPeriod FROM loan_cur WHERE paymentPeriod < 12
UNION ALL SELECT 'loan_trx', record_id, 'interest_rate', date, customerId, interest_rate FROM loan_cur WHERE interest_rate < 0.05
"""
