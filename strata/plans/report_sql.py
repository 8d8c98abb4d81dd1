"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests."""

from strata.plans.warehouse_sql import CURRENT_LOAD_CTES

CUSTOMER_CHURN_BY_CATEGORY_SQL = f"""
WITH {CURRENT_LOAD_CTES},
o AS (SELECT customerId, date, is_active, lag(is_active) OVER (PARTITION BY customerId ORDER BY date, emitted_at, record_id) AS p
      FROM cus_cur WHERE is_active IS NOT NULL),
d AS (SELECT row_number() OVER () AS k, * FROM o WHERE p AND NOT is_active),
c AS (SELECT d.k, arg_max(coalesce(nullif(r.category, ''), 'NOT-CLASSIFIED'), (r.date, r.emitted_at, r.record_id)) AS category
      FROM d JOIN drv_cur r ON r.customerId = d.customerId AND r.date <= d.date GROUP BY 1)
SELECT CAST(date_trunc('month', d.date) AS DATE) AS month, c.category, count(*) AS deactivations
FROM d LEFT JOIN c USING (k) GROUP BY ALL
"""

CUSTOMER_MONTHLY_SNAPSHOT_SQL = f"""
WITH {CURRENT_LOAD_CTES},
s(day) AS (VALUES (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31')),
c AS (SELECT * FROM s JOIN cus_cur ON date <= day
      QUALIFY row_number() OVER (PARTITION BY day, customerId ORDER BY date DESC, emitted_at DESC, record_id DESC) = 1),
d AS (SELECT * FROM s JOIN drv_cur ON date <= day
      QUALIFY row_number() OVER (PARTITION BY day, customerId ORDER BY date DESC, emitted_at DESC, record_id DESC) = 1),
l AS (SELECT day, customerId, count(*) FILTER (date > day - 30) AS n, max(date) AS last,
             sum(CASE WHEN loanAmount IS NULL THEN 0 WHEN loanAmount < 1000 THEN 1000 ELSE loanAmount END)
               FILTER (date > day - 30) AS amount
      FROM s JOIN loan_cur ON date <= day GROUP BY 1, 2)
SELECT c.day AS snapshot_day, c.customerId AS customerid, c.gender, c.is_active,
       CASE WHEN d.day IS NOT NULL THEN coalesce(d.monthly_salary, 1500) END AS monthlysalary,
       CASE WHEN d.day IS NOT NULL THEN greatest(coalesce(d.health_score, 100), 100) END AS healthscore,
       CASE WHEN d.day IS NOT NULL THEN coalesce(nullif(d.category, ''), 'NOT-CLASSIFIED') END AS category,
       coalesce(l.n, 0) AS loans_30d, coalesce(l.amount, 0.0) AS amount_30d, c.day - l.last AS days_since_loan
FROM c LEFT JOIN d ON d.day = c.day AND d.customerId = c.customerId
LEFT JOIN l ON l.day = c.day AND l.customerId = c.customerId
"""

MARKETING_CONTACT_LIST_SQL = rf"""
WITH {CURRENT_LOAD_CTES},
c AS (SELECT * FROM cus_cur
      QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY date DESC, emitted_at DESC, record_id DESC) = 1),
d AS (SELECT * FROM drv_cur
      QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY date DESC, emitted_at DESC, record_id DESC) = 1),
r AS (SELECT c.customerId AS customerid, firstName AS firstname, lastName AS lastname,
             CASE WHEN regexp_matches(email, '[^@ ]+@[^@ ]+\.[A-Za-z]+') THEN email END AS email,
             nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
             CASE WHEN d.date IS NOT NULL THEN coalesce(nullif(category, ''), 'NOT-CLASSIFIED') END AS category,
             CASE WHEN d.date IS NOT NULL THEN coalesce(health_score < 100, false) END AS isriskycustomer
      FROM c LEFT JOIN d ON d.customerId = c.customerId WHERE is_active)
SELECT * FROM r WHERE email IS NOT NULL OR phone IS NOT NULL
"""

LOAN_REPAYMENT_CALENDAR_SQL = f"""
WITH {CURRENT_LOAD_CTES},
p AS (SELECT date_trunc('month', date) + to_months(CAST(unnest(range(1, paymentPeriod + 1)) AS INTEGER)) AS month,
             upper(trim(currencyType)) AS currency, greatest(loanAmount, 1000) / paymentPeriod AS part
      FROM loan_cur WHERE loanAmount IS NOT NULL AND paymentPeriod >= 1)
SELECT CAST(month AS DATE) AS month, currency, sum(part) AS due, count(*) AS loans FROM p GROUP BY ALL
"""

CHANNEL_DAILY_TREND_SQL = f"""
WITH {CURRENT_LOAD_CTES},
g AS (SELECT * FROM (SELECT CAST(unnest(range(DATE '2024-02-21', DATE '2024-03-21', INTERVAL 1 DAY)) AS DATE) AS day),
                    (SELECT DISTINCT evaluationChannel AS channel FROM loan_cur WHERE evaluationChannel IS NOT NULL)),
l AS (SELECT date, evaluationChannel AS channel,
             CASE WHEN loanAmount IS NULL THEN 0 WHEN loanAmount < 1000 THEN 1000 ELSE loanAmount END AS amount FROM loan_cur)
SELECT CAST(day AS TIMESTAMP) AS date_day, g.channel AS evaluationchannel, count(l.date) FILTER (l.date = day) AS loans,
       coalesce(sum(amount) FILTER (l.date = day), 0.0) AS amount, coalesce(sum(amount), 0.0) / 7 AS avg_amount_7d
FROM g LEFT JOIN l ON l.channel = g.channel AND l.date BETWEEN day - 6 AND day GROUP BY day, g.channel
"""

MISSED_SYNC_SLOTS_SQL = """
WITH r AS (SELECT 'customer_cdc' AS feed, emitted_at FROM customer_cdc
           UNION ALL SELECT 'customer_drivers', emitted_at FROM customer_drivers
           UNION ALL SELECT 'loan_trx', emitted_at FROM loan_trx),
s AS (SELECT feed, unnest(range(CAST(min(emitted_at) AS DATE) + INTERVAL 2 HOUR, CAST(CAST(max(emitted_at) AS DATE) AS TIMESTAMP),
                                INTERVAL 1 DAY)) AS slot_start FROM r GROUP BY 1)
SELECT feed, slot_start FROM s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.feed = s.feed AND emitted_at >= slot_start AND emitted_at < slot_start + INTERVAL 2 HOUR)
"""

# Local days begin at 08:00 UTC until 2024-03-10 and at 07:00 UTC after it.
ROWS_LANDED_BY_LOCAL_PERIOD_SQL = """
WITH r AS (SELECT DISTINCT 'customer_cdc' AS feed, record_id, emitted_at AS t FROM customer_cdc
           UNION ALL SELECT DISTINCT 'customer_drivers', record_id, emitted_at FROM customer_drivers
           UNION ALL SELECT DISTINCT 'loan_trx', record_id, emitted_at FROM loan_trx)
SELECT feed, count(*) FILTER (t >= TIMESTAMP '2024-03-19 07:00:00' AND t < TIMESTAMP '2024-03-20 07:00:00') AS today,
       count(*) FILTER (t >= TIMESTAMP '2024-03-18 07:00:00' AND t < TIMESTAMP '2024-03-19 07:00:00') AS yesterday,
       count(*) FILTER (t >= TIMESTAMP '2024-03-11 07:00:00' AND t < TIMESTAMP '2024-03-18 07:00:00') AS last_week,
       count(*) FILTER (t >= TIMESTAMP '2024-02-01 08:00:00' AND t < TIMESTAMP '2024-03-01 08:00:00') AS last_month
FROM r GROUP BY feed
"""

CUSTOMER_FIELD_CHANGES_SQL = f"""
WITH {CURRENT_LOAD_CTES},
v AS (SELECT record_id, date, customerId, emitted_at, unnest([
        {{'field': 'firstName', 'v': firstName}}, {{'field': 'lastName', 'v': lastName}}, {{'field': 'phone', 'v': phone}},
        {{'field': 'email', 'v': email}}, {{'field': 'gender', 'v': gender}}, {{'field': 'address', 'v': address}},
        {{'field': 'is_active', 'v': CAST(is_active AS VARCHAR)}}]) AS f FROM cus_cur),
o AS (SELECT *, lag(f.v) OVER w AS old, row_number() OVER w AS n FROM v
      WINDOW w AS (PARTITION BY customerId, f.field ORDER BY date, emitted_at, record_id))
SELECT record_id, f.field AS field, date, customerId AS customerid, old AS old_value, f.v AS new_value
FROM o WHERE n > 1 AND old IS DISTINCT FROM f.v
"""

MONTHLY_LOANS_AS_REPORTED_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2024-01-02', DATE '2024-04-10', INTERVAL 1 DAY)) AS DATE) AS day),
f AS (SELECT day, source_file, max(emitted_at) AS latest FROM m JOIN loan_trx ON emitted_at < day + INTERVAL 6 HOUR GROUP BY ALL)
SELECT day AS reported_on, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS loans,
       sum(CASE WHEN loanAmount IS NULL THEN 0 WHEN loanAmount < 1000 THEN 1000 ELSE loanAmount END) AS amount
FROM f JOIN (SELECT DISTINCT ON (record_id) * FROM loan_trx) l
  ON l.source_file = f.source_file AND emitted_at < day + INTERVAL 6 HOUR AND emitted_at > latest - INTERVAL 12 HOUR
GROUP BY ALL
"""

LOAN_TRAINING_FEATURES_SQL = f"""
WITH {CURRENT_LOAD_CTES},
d AS (SELECT DISTINCT customerId, date FROM loan_cur),
h AS (SELECT d.customerId, d.date, count(*) FILTER (l.date >= d.date - 30) AS n,
             sum(coalesce(l.loanAmount, 0)) FILTER (l.date >= d.date - 30) AS amount, max(l.date) AS last
      FROM d JOIN (SELECT customerId, date, loanAmount FROM loan_cur) l ON l.customerId = d.customerId AND l.date < d.date GROUP BY ALL),
r AS (SELECT d.customerId, d.date, c.health_score, c.current_debt, c.category
      FROM d JOIN drv_cur c ON c.customerId = d.customerId AND c.date < d.date
      QUALIFY row_number() OVER (PARTITION BY d.customerId, d.date ORDER BY c.date DESC, c.emitted_at DESC, c.record_id DESC) = 1)
SELECT l.record_id, l.date, l.customerId AS customerid, l.loanAmount AS loanamount, coalesce(h.n, 0) AS loans_30d,
       coalesce(h.amount, 0.0) AS amount_30d, l.date - h.last AS days_since_loan, r.health_score, r.current_debt, r.category
FROM loan_cur l LEFT JOIN h ON h.customerId = l.customerId AND h.date = l.date
LEFT JOIN r ON r.customerId = l.customerId AND r.date = l.date
"""
