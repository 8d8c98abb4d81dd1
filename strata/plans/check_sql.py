"""Reference SQL (DuckDB dialect) for the data-quality jobs, used by the tests."""

from strata.plans.warehouse_sql import CURRENT_LOAD_CTES

VALUE_LENGTH_CHECK_SQL = """
SELECT record_id, 'customerId' AS column_name, length(customerId) AS length FROM customer_cdc
WHERE length(customerId) <> 14
UNION ALL
SELECT record_id, 'address', length(address) FROM customer_cdc
WHERE length(address) < 5 OR length(address) > 200
"""

LIKE_PATTERN_CHECK_SQL = """
SELECT record_id, customerId FROM customer_cdc
WHERE NOT (customerId LIKE 'CUS%' OR customerId LIKE 'CU5%')
"""

REGEX_CHECK_SQL = """
SELECT record_id, email FROM customer_cdc
WHERE NOT coalesce(regexp_matches(email, '[^@ ]+@[^@ ]+\\.[A-Za-z]+'), false)
"""

CONSISTENT_CASING_CHECK_SQL = """
SELECT lower(gender) AS lower_value, count(*) AS spellings
FROM (SELECT DISTINCT gender FROM customer_cdc WHERE gender IS NOT NULL)
GROUP BY 1 HAVING count(*) > 1
"""

MIN_MAX_CHECK_SQL = """
SELECT date, min(interest_rate) AS min_rate, max(loanAmount) AS max_amount FROM loan_trx
GROUP BY date HAVING min(interest_rate) < 0.05 OR max(loanAmount) > 1000000
"""

SUM_MEAN_CHECK_SQL = """
SELECT category, avg(health_score) AS mean_score FROM customer_drivers
GROUP BY category HAVING avg(health_score) < 300 OR avg(health_score) > 800
"""

STDDEV_CHECK_SQL = """
SELECT evaluationChannel, stddev_samp(interest_rate) AS stddev_rate FROM loan_trx
GROUP BY 1 HAVING stddev_samp(interest_rate) < 0.07 OR stddev_samp(interest_rate) > 0.09
"""

QUANTILE_CHECK_SQL = """
SELECT currencyType, quantile_cont(loanAmount, 0.5) AS median_amount FROM loan_trx
GROUP BY 1 HAVING quantile_cont(loanAmount, 0.5) < 5000 OR quantile_cont(loanAmount, 0.5) > 10000
"""

DISTINCT_COUNT_CHECK_SQL = """
SELECT date, count(DISTINCT evaluationChannel) AS n_channels, count(DISTINCT paymentPeriod) AS n_periods
FROM loan_trx GROUP BY date
HAVING count(DISTINCT evaluationChannel) <> 5 OR count(DISTINCT paymentPeriod) NOT BETWEEN 6 AND 7
"""

UNIQUE_PROPORTION_CHECK_SQL = """
SELECT date, ratio FROM (
  SELECT date, count(DISTINCT email)::DOUBLE / nullif(count(email), 0) AS ratio
  FROM customer_cdc GROUP BY date)
WHERE ratio < 0.99 OR ratio > 1
"""

DISTINCT_VALUES_SET_CHECK_SQL = """
WITH s(value) AS (VALUES ('RETAIL'), ('PREMIUM'), ('SME'), ('PRIVATE'), ('STUDENT'), ('CORPORATE')),
v AS (SELECT DISTINCT category AS value FROM customer_drivers)
SELECT 'not_in_set' AS side, value FROM v WHERE value IS NULL OR value NOT IN (SELECT value FROM s)
UNION ALL
SELECT 'missing', value FROM s WHERE value NOT IN (SELECT value FROM v WHERE value IS NOT NULL)
"""

EXPRESSION_IS_TRUE_CHECK_SQL = """
SELECT record_id, loanAmount * interest_rate AS expr_value FROM loan_trx
WHERE currencyType = 'USD' AND loanAmount * interest_rate >= 20000
"""

EXPRESSION_BETWEEN_CHECK_SQL = """
SELECT date, count(*) AS row_count FROM loan_trx GROUP BY date
HAVING count(*) < 0.01 * (SELECT count(*) FROM loan_trx) OR count(*) > 0.03 * (SELECT count(*) FROM loan_trx)
"""

MOST_COMMON_VALUE_CHECK_SQL = """
SELECT value, row_count, value IN ('ONLINE', 'BRANCH') AS passed FROM (
  SELECT evaluationChannel AS value, count(*) AS row_count,
         row_number() OVER (ORDER BY count(*) DESC, evaluationChannel) AS r
  FROM loan_trx WHERE evaluationChannel IS NOT NULL GROUP BY 1)
WHERE r = 2
"""

MULTICOLUMN_SUM_CHECK_SQL = """
SELECT date, sum(monthly_salary) + sum(current_debt) AS total FROM customer_drivers
GROUP BY date HAVING sum(monthly_salary) + sum(current_debt) <> 0
"""

NOT_NULL_PROPORTION_CHECK_SQL = """
WITH t AS (SELECT count(*) AS n, count(date) AS c1, count(customerId) AS c2, count(monthly_salary) AS c3,
                  count(health_score) AS c4, count(current_debt) AS c5, count(category) AS c6,
                  count(source_file) AS c7, count(emitted_at) AS c8, count(record_id) AS c9
           FROM customer_drivers),
p AS (
  SELECT 'date' AS column_name, c1::DOUBLE / n AS proportion FROM t UNION ALL
  SELECT 'customerId', c2::DOUBLE / n FROM t UNION ALL
  SELECT 'monthly_salary', c3::DOUBLE / n FROM t UNION ALL
  SELECT 'health_score', c4::DOUBLE / n FROM t UNION ALL
  SELECT 'current_debt', c5::DOUBLE / n FROM t UNION ALL
  SELECT 'category', c6::DOUBLE / n FROM t UNION ALL
  SELECT 'source_file', c7::DOUBLE / n FROM t UNION ALL
  SELECT 'emitted_at', c8::DOUBLE / n FROM t UNION ALL
  SELECT 'record_id', c9::DOUBLE / n FROM t)
SELECT column_name, proportion, proportion >= 0.96 AS passed FROM p
"""

_LOAN_COLUMNS = ["date", "customerId", "paymentPeriod", "loanAmount", "currencyType",
                 "evaluationChannel", "interest_rate", "source_file", "emitted_at", "record_id"]

AT_LEAST_ONE_AND_NOT_CONSTANT_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values, "
    f"count({c}) > 0 AS at_least_one, count(DISTINCT {c}) <> 1 AS not_constant FROM loan_trx"
    for c in _LOAN_COLUMNS)

ROW_COUNT_CHECK_SQL = """
WITH f AS (SELECT source_file, count(*) AS row_count FROM customer_drivers GROUP BY 1)
SELECT source_file, row_count FROM f
WHERE row_count < 1 OR row_count > 2.5 * (SELECT quantile_cont(row_count, 0.5) FROM f)
"""

GROUP_SUM_ZSCORE_CHECK_SQL = """
WITH s AS (SELECT customerId, sum(loanAmount) AS s FROM loan_trx GROUP BY 1),
z AS (SELECT customerId, s, (s - (SELECT avg(s) FROM s)) / (SELECT stddev_samp(s) FROM s) AS z FROM s)
SELECT customerId, s, z FROM z WHERE abs(z) > 3
"""

MOVING_STDDEV_ANOMALY_CHECK_SQL = """
WITH t AS (SELECT evaluationChannel, date, sum(loanAmount) AS total FROM loan_trx GROUP BY 1, 2),
v AS (SELECT *, CASE WHEN total IS NULL OR total = 0 THEN 0 ELSE ln(total) END AS v FROM t),
d AS (SELECT *, v - coalesce(lag(v) OVER (PARTITION BY evaluationChannel ORDER BY date), 0) AS d FROM v),
s AS (SELECT *,
        avg(d) OVER (PARTITION BY evaluationChannel ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS a,
        stddev_samp(d) OVER (PARTITION BY evaluationChannel ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sd
      FROM d)
SELECT evaluationChannel, date, (d - a) / sd AS z FROM s
WHERE date BETWEEN DATE '2024-03-17' AND DATE '2024-03-30' AND sd IS NOT NULL AND sd <> 0
  AND abs((d - a) / sd) > 3
"""

UNIQUE_CHECK_SQL = """
SELECT record_id, count(*) AS n FROM customer_cdc WHERE is_active AND record_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

NOT_NULL_CHECK_SQL = "SELECT record_id FROM customer_cdc WHERE is_active AND email IS NULL"

NULL_CHECK_SQL = """
SELECT record_id, loanAmount FROM loan_trx WHERE paymentPeriod IS NULL AND loanAmount IS NOT NULL
"""

COMPOUND_UNIQUE_CHECK_SQL = """
SELECT date, customerId, source_file, count(*) AS n FROM customer_drivers
WHERE NOT (date IS NULL AND customerId IS NULL AND source_file IS NULL)
GROUP BY ALL HAVING count(*) > 1
"""

UNIQUE_COMBINATION_CHECK_SQL = """
SELECT date, customerId, paymentPeriod, count(*) AS n FROM loan_trx GROUP BY ALL HAVING count(*) > 1
"""

RANGE_CHECK_SQL = """
SELECT record_id, health_score FROM customer_drivers WHERE health_score < 100 OR health_score > 900
"""

IN_SET_CHECK_SQL = """
SELECT record_id, currencyType FROM loan_trx WHERE currencyType IS NULL OR currencyType NOT IN ('USD', 'EUR')
"""

NOT_IN_SET_CHECK_SQL = """
SELECT category, count(*) AS n FROM customer_drivers WHERE category IN ('', ' ') GROUP BY 1
"""

INCREASING_CHECK_SQL = """
SELECT record_id FROM (
  SELECT record_id, emitted_at,
         lag(emitted_at) OVER (PARTITION BY source_file ORDER BY emitted_at, record_id) AS prev
  FROM loan_trx)
WHERE prev IS NOT NULL AND emitted_at IS NOT NULL AND NOT (emitted_at > prev)
"""

SEQUENTIAL_VALUES_CHECK_SQL = """
SELECT customerId, date, previous_date FROM (
  SELECT customerId, date, lag(date) OVER (PARTITION BY customerId ORDER BY date) AS previous_date
  FROM customer_drivers)
WHERE previous_date IS NOT NULL AND date <> previous_date + 1
"""

MUTUALLY_EXCLUSIVE_RANGES_CHECK_SQL = """
WITH d AS (SELECT DISTINCT customerId, date FROM customer_cdc),
r AS (SELECT customerId, date AS lower_bound,
             coalesce(lead(date) OVER (PARTITION BY customerId ORDER BY date), DATE '2024-04-01') AS upper_bound
      FROM d),
n AS (SELECT *, lead(lower_bound) OVER (PARTITION BY customerId ORDER BY lower_bound, upper_bound) AS nl FROM r)
SELECT customerId, lower_bound, upper_bound FROM n
WHERE NOT coalesce(lower_bound IS NOT NULL AND upper_bound IS NOT NULL AND lower_bound < upper_bound
                   AND (nl IS NULL OR upper_bound = nl), false)
"""

PAIR_GREATER_CHECK_SQL = """
SELECT record_id, monthly_salary * 12 AS a, current_debt AS b FROM customer_drivers
WHERE NOT (monthly_salary * 12 > current_debt)
"""

PAIR_EQUAL_CHECK_SQL = """
SELECT record_id, date, file_day FROM (
  SELECT record_id, date, TRY_CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) AS DATE) AS file_day
  FROM loan_trx)
WHERE date <> file_day
"""

PAIR_IN_SET_CHECK_SQL = """
SELECT record_id FROM loan_trx
WHERE NOT coalesce((currencyType = 'USD' AND evaluationChannel = 'ONLINE')
               OR (currencyType = 'USD' AND evaluationChannel = 'BRANCH')
               OR (currencyType = 'EUR' AND evaluationChannel = 'ONLINE')
               OR (currencyType = 'EUR' AND evaluationChannel = 'BRANCH')
               OR (currencyType = 'USD' AND evaluationChannel = 'AGENT')
               OR (currencyType = 'EUR' AND evaluationChannel = 'AGENT'), true)
"""

UNIQUE_WITHIN_RECORD_CHECK_SQL = """
SELECT record_id FROM customer_cdc
WHERE NOT (firstName IS NULL AND lastName IS NULL AND address IS NULL)
  AND NOT coalesce(firstName <> lastName AND firstName <> address AND lastName <> address, false)
"""

ROW_COUNT_VS_OTHER_TABLE_CHECK_SQL = """
WITH a AS (SELECT date, count(*) AS a FROM loan_trx GROUP BY 1),
b AS (SELECT date, count(*) AS b FROM customer_drivers GROUP BY 1)
SELECT coalesce(a.date, b.date) AS date, coalesce(a, 0) AS a, coalesce(b, 0) AS b
FROM a FULL JOIN b ON a.date = b.date WHERE coalesce(a, 0) <> coalesce(b, 0)
"""

EQUAL_ROWCOUNT_CHECK_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM customer_cdc) AS count_a, (SELECT count(*) FROM customer_drivers) AS count_b)
SELECT count_a, count_b, abs(count_a - count_b) AS equal_failures,
       CASE WHEN count_a >= count_b THEN count_a - count_b + 1 ELSE 0 END AS fewer_failures FROM c
"""

TABLE_EQUALITY_CHECK_SQL = f"""
WITH {CURRENT_LOAD_CTES},
first_load AS (
  SELECT l.* FROM loan_trx l
  JOIN (SELECT source_file, min(emitted_at) m FROM loan_trx GROUP BY 1) f USING (source_file)
  WHERE l.emitted_at < f.m + INTERVAL 12 HOUR),
a AS (SELECT date, customerId, loanAmount FROM first_load),
b AS (SELECT date, customerId, loanAmount FROM loan_cur)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

CARDINALITY_EQUALITY_CHECK_SQL = """
WITH a AS (SELECT customerId, count(*) AS n FROM customer_drivers GROUP BY 1),
b AS (SELECT customerId, count(*) AS n FROM loan_trx GROUP BY 1)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

ORPHAN_KEYS_CHECK_SQL = """
SELECT record_id, customerId FROM loan_trx l
WHERE date >= DATE '2024-03-01' AND customerId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_cdc c WHERE c.is_active AND c.customerId = l.customerId)
"""

RECENCY_CHECK_SQL = """
SELECT 'loan_trx' AS table_name, max(emitted_at) AS latest,
       coalesce(max(emitted_at) >= TIMESTAMP '2024-04-03' - INTERVAL 2 DAY, true) AS passed FROM loan_trx
UNION ALL
SELECT 'customer_drivers', max(emitted_at),
       coalesce(max(emitted_at) >= TIMESTAMP '2024-04-03' - INTERVAL 2 DAY, true) FROM customer_drivers
UNION ALL
SELECT 'customer_cdc', max(emitted_at),
       coalesce(max(emitted_at) >= TIMESTAMP '2024-04-03' - INTERVAL 2 DAY, true) FROM customer_cdc
"""

RECENT_DATA_CHECK_SQL = """
SELECT latest, latest > TIMESTAMP '2024-03-20' - INTERVAL 1 DAY AS passed FROM (
  SELECT coalesce(max(emitted_at), TIMESTAMP '1970-01-01') AS latest FROM loan_trx
  WHERE emitted_at <= TIMESTAMP '2024-03-20')
"""

GROUPED_RECENT_DATA_CHECK_SQL = """
SELECT customerId, max(date) AS latest FROM customer_drivers WHERE date <= DATE '2024-03-31'
GROUP BY 1 HAVING max(date) < DATE '2024-03-17'
"""

DATE_GAP_CHECK_SQL = """
WITH s AS (SELECT * FROM customer_cdc WHERE customerId LIKE 'CU5%'),
spine AS (SELECT unnest(generate_series((SELECT min(date) FROM s), (SELECT max(date) FROM s) - 1,
                                        INTERVAL 1 DAY))::DATE AS date_day)
SELECT date_day FROM spine WHERE date_day NOT IN (SELECT date FROM s)
"""

REGEX_LIST_CHECK_SQL = r"""
SELECT 'phone' AS rule, record_id, phone AS value FROM customer_cdc
WHERE phone IS NULL OR NOT (regexp_matches(phone, '^\([0-9]{3}\) 555-') OR regexp_matches(phone, '^\+1 '))
UNION ALL
SELECT 'email', record_id, email FROM customer_cdc WHERE contains(email, ' at ') OR regexp_matches(email, '[^ -~]')
"""

DISTINCT_COUNT_VS_OTHER_TABLE_CHECK_SQL = """
SELECT * FROM (SELECT (SELECT count(DISTINCT customerId) FROM loan_trx) AS a,
                      (SELECT count(DISTINCT customerId) FROM customer_drivers) AS b) WHERE a <> b
"""
