"""Reference SQL (DuckDB dialect) for the reshaping and set-operation jobs."""

PIVOT_LOANS_BY_CURRENCY_SQL = """
SELECT evaluationChannel,
       sum(CASE WHEN currencyType = 'USD' THEN 1 ELSE 0 END) AS usd,
       sum(CASE WHEN currencyType = 'EUR' THEN 1 ELSE 0 END) AS eur
FROM loan_trx GROUP BY 1
"""

UNPIVOT_CUSTOMER_DRIVERS_SQL = """
SELECT date, customerId, 'monthly_salary' AS field_name, CAST(monthly_salary AS VARCHAR) AS value FROM customer_drivers
UNION ALL SELECT date, customerId, 'health_score', CAST(health_score AS VARCHAR) FROM customer_drivers
UNION ALL SELECT date, customerId, 'current_debt', CAST(current_debt AS VARCHAR) FROM customer_drivers
UNION ALL SELECT date, customerId, 'category', category FROM customer_drivers
"""

UNION_FEEDS_BY_NAME_SQL = """
SELECT 'customer_cdc' AS source_relation, date, customerId, firstName, lastName, phone, email, gender, address,
       is_active, source_file, emitted_at, record_id, NULL::DOUBLE AS monthly_salary, NULL::INT AS health_score,
       NULL::DOUBLE AS current_debt, NULL::VARCHAR AS category, NULL::INT AS paymentPeriod,
       NULL::DOUBLE AS loanAmount, NULL::VARCHAR AS currencyType, NULL::VARCHAR AS evaluationChannel,
       NULL::DOUBLE AS interest_rate
FROM customer_cdc
UNION ALL
SELECT 'customer_drivers', date, customerId, NULL, NULL, NULL, NULL, NULL, NULL, NULL, source_file, emitted_at,
       record_id, monthly_salary, health_score, current_debt, category, NULL, NULL, NULL, NULL, NULL
FROM customer_drivers
UNION ALL
SELECT 'loan_trx', date, customerId, NULL, NULL, NULL, NULL, NULL, NULL, NULL, source_file, emitted_at,
       record_id, NULL, NULL, NULL, NULL, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate
FROM loan_trx
"""

UNION_TABLES_BY_PATTERN_SQL = """
SELECT 'customer_drivers' AS source_relation, date, customerId, monthly_salary, health_score, current_debt,
       category, source_file, emitted_at, record_id
FROM customer_drivers
"""

SELECT_ALL_EXCEPT_SQL = """
SELECT date AS l_date_raw, customerId AS l_customerId_raw, paymentPeriod AS l_paymentPeriod_raw,
       loanAmount AS l_loanAmount_raw, currencyType AS l_currencyType_raw,
       evaluationChannel AS l_evaluationChannel_raw, interest_rate AS l_interest_rate_raw,
       emitted_at AS l_emitted_at_raw
FROM loan_trx
"""

BLANK_STRINGS_TO_NULL_SQL = """
SELECT date, nullif(customerId, '') AS customerId, nullif(firstName, '') AS firstName,
       nullif(lastName, '') AS lastName, nullif(phone, '') AS phone, nullif(email, '') AS email,
       nullif(gender, '') AS gender, nullif(address, '') AS address, is_active,
       nullif(source_file, '') AS source_file, emitted_at, nullif(record_id, '') AS record_id
FROM customer_cdc
"""

COLUMN_VALUE_FREQUENCIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, category ASC NULLS LAST) AS INT) AS rank_no,
       category, row_count
FROM (SELECT category, count(*) AS row_count FROM customer_drivers GROUP BY 1)
QUALIFY rank_no <= 5
"""

DISTINCT_EXCEPT_SQL = """
SELECT date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate
FROM loan_trx WHERE date = DATE '2024-03-15'
EXCEPT
SELECT date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate
FROM loan_trx WHERE source_file LIKE '%\\_2024-03-15.csv' ESCAPE '\\'
"""

DISTINCT_INTERSECT_SQL = """
SELECT date, customerId FROM customer_drivers WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
INTERSECT
SELECT date, customerId FROM loan_trx WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

SURROGATE_KEYS_SQL = """
SELECT record_id, md5(concat_ws('-', coalesce(strftime(date, '%Y-%m-%d'), ''), coalesce(customerId, ''),
                                 coalesce(CAST(paymentPeriod AS VARCHAR), ''))) AS loan_key
FROM loan_trx
"""

EXACT_PERCENTILES_SQL = """
SELECT evaluationChannel, quantile_cont(loanAmount, 0.5) AS p50, quantile_cont(loanAmount, 0.9) AS p90
FROM loan_trx GROUP BY 1
"""

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count, {mn} AS min_value, {mx} AS max_value, "
    f"{avg} AS mean, {sd} AS stddev FROM loan_trx"
    for c, mn, mx, avg, sd in [
        ("date", "CAST(min(date) AS VARCHAR)", "CAST(max(date) AS VARCHAR)", "NULL::DOUBLE", "NULL::DOUBLE"),
        ("customerId", "min(customerId)", "max(customerId)", "NULL::DOUBLE", "NULL::DOUBLE"),
        ("paymentPeriod", "CAST(min(paymentPeriod) AS VARCHAR)", "CAST(max(paymentPeriod) AS VARCHAR)",
         "avg(paymentPeriod)", "stddev_samp(paymentPeriod)"),
        ("loanAmount", "CAST(min(loanAmount) AS VARCHAR)", "CAST(max(loanAmount) AS VARCHAR)",
         "avg(loanAmount)", "stddev_samp(loanAmount)"),
        ("currencyType", "min(currencyType)", "max(currencyType)", "NULL::DOUBLE", "NULL::DOUBLE"),
        ("evaluationChannel", "min(evaluationChannel)", "max(evaluationChannel)", "NULL::DOUBLE",
         "NULL::DOUBLE"),
        ("interest_rate", "CAST(min(interest_rate) AS VARCHAR)", "CAST(max(interest_rate) AS VARCHAR)",
         "avg(interest_rate)", "stddev_samp(interest_rate)"),
        ("source_file", "min(source_file)", "max(source_file)", "NULL::DOUBLE", "NULL::DOUBLE"),
        ("emitted_at", "strftime(min(emitted_at), '%Y-%m-%d %H:%M:%S.%f')",
         "strftime(max(emitted_at), '%Y-%m-%d %H:%M:%S.%f')", "NULL::DOUBLE", "NULL::DOUBLE"),
        ("record_id", "min(record_id)", "max(record_id)", "NULL::DOUBLE", "NULL::DOUBLE"),
    ])
