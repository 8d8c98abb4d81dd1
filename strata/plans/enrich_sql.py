"""Reference SQL (DuckDB dialect) for the enrichment and calendar jobs."""

INTEGER_SERIES_SQL = """
SELECT generate_series AS generated_number
FROM generate_series(1, (SELECT count(DISTINCT date) FROM loan_trx))
"""

DATE_SPINE_SQL = """
SELECT CAST(unnest(generate_series((SELECT min(date) FROM loan_trx), (SELECT max(date) FROM loan_trx) - 1,
                                   INTERVAL 1 DAY)) AS DATE) AS date_day
"""

ADD_CALENDAR_ATTRIBUTES_SQL = """
SELECT date, isodow(date) AS day_of_week, strftime(date, '%a') AS day_name, strftime(date, '%b') AS month_name,
       dayofyear(date) AS day_of_year,
       CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start,
       CAST(date - CAST(dayofweek(date) AS INTEGER) + 6 AS DATE) AS week_end,
       (dayofyear(date) - 1) // 7 + 1 AS week_of_year,
       CAST(date_trunc('week', date) AS DATE) AS iso_week_start,
       weekofyear(date) AS iso_week_of_year
FROM (SELECT DISTINCT date FROM loan_trx)
"""

_SUN = "CAST({d} - CAST(dayofweek({d}) AS INTEGER) AS DATE)"

SHIFT_AND_DIFF_DATES_SQL = f"""
SELECT record_id,
       CAST(emitted_at AS DATE) - date AS days_late,
       ({_SUN.format(d='CAST(emitted_at AS DATE)')} - {_SUN.format(d='date')}) // 7 AS weeks_late,
       (year(emitted_at) - year(date)) * 12 + month(emitted_at) - month(date) AS months_late,
       CAST(date + to_months(paymentPeriod) AS DATE) AS due_date,
       date_trunc('hour', emitted_at) AS load_hour
FROM loan_trx
"""

LABEL_RELATIVE_PERIODS_SQL = """
SELECT date, date = DATE '2024-03-19' AS is_yesterday,
       date BETWEEN DATE '2024-03-11' AND DATE '2024-03-17' AS is_last_week,
       date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AS is_last_month,
       CAST(DATE '2024-03-20' - date AS INTEGER) AS days_ago
FROM (SELECT DISTINCT date FROM loan_trx)
"""

NORMALIZE_TIMES_SQL = """
SELECT response_id, make_timestamp(server_epoch * 1000000) AS server_ts,
       timezone('America/Los_Angeles', timezone('UTC', requested_at)) AS requested_local,
       epoch_us(requested_at) / 1000000.0 AS requested_epoch,
       server_epoch - epoch_us(requested_at) / 1000000.0 AS lag_seconds
FROM roster_responses
"""

CLEAN_CUSTOMER_TEXT_SQL = """
SELECT record_id, firstName || ' ' || lastName AS full_name,
       CASE WHEN email IS NULL THEN NULL WHEN strpos(email, '@') = 0 THEN ''
            ELSE substr(email, strpos(email, '@') + 1) END AS email_domain,
       strpos(email, '@') AS at_pos,
       regexp_replace(phone, '[()\\-.+ ]', '', 'g') AS phone_digits,
       length(lastName) AS name_length
FROM customer_cdc
"""

DERIVE_LOAN_MEASURES_SQL = """
SELECT record_id, coalesce(loanAmount, 0) + coalesce(loanAmount * interest_rate, 0) AS total_cost,
       CASE WHEN loanAmount IS NULL THEN NULL WHEN loanAmount < 0 THEN 0 WHEN loanAmount >= 50000 THEN 11
            ELSE CAST(floor(loanAmount / 5000) AS BIGINT) + 1 END AS amount_bucket,
       CASE WHEN loanAmount > 0 THEN ln(loanAmount) END AS log_amount
FROM loan_trx
"""

ADD_DISTANCE_SQL = """
WITH t AS (SELECT DISTINCT team_id FROM roster_responses),
p AS (SELECT team_id AS team_a, lead(team_id) OVER (ORDER BY team_id) AS team_b FROM t),
c AS (SELECT team_a, team_b, (team_a % 180) - 90 AS lat1, (team_a % 360) - 180 AS lon1,
             (team_b % 180) - 90 AS lat2, (team_b % 360) - 180 AS lon2 FROM p WHERE team_b IS NOT NULL),
d AS (SELECT team_a, team_b, 2 * 3961 * asin(sqrt(pow(sin(radians((lat2 - lat1) / 2)), 2)
            + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians((lon2 - lon1) / 2)), 2))) AS mi FROM c)
SELECT team_a, team_b, mi AS distance_mi, mi * 1.60934 AS distance_km FROM d
"""

LOAN_DAYS_LAST_MONTH_SQL = """
WITH newest AS (SELECT max(date) AS d FROM loan_trx),
days AS (SELECT CAST(unnest(generate_series(d - INTERVAL 30 DAY, CAST(d AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM newest)
SELECT day, count(l.date) AS loans FROM days LEFT JOIN loan_trx l ON l.date = day GROUP BY day
"""
