-- DuckDB: customer_history_scd2, over the landing tables registered as views.
WITH recs AS (
    SELECT id AS userId, firstName AS first_name, lastName AS last_name, email, phone,
           company.address.city AS city, company.address.state AS state, company.address.country AS country,
           fetched_at, page_no, pos_in_page, CAST(fetched_at AS DATE) AS pull_date
    FROM user_feed
),
pr AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY userId, pull_date ORDER BY fetched_at, page_no, pos_in_page,
           first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST) AS rn
        FROM recs) WHERE rn = 1
),
f AS (SELECT *, row_number() OVER w = 1 OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w OR phone IS DISTINCT FROM lag(phone) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR country IS DISTINCT FROM lag(country) OVER w AS start FROM pr WINDOW w AS (PARTITION BY userId ORDER BY pull_date)),
v AS (SELECT userId, first_name, last_name, email, phone, city, state, country, fetched_at AS valid_from FROM f WHERE start)
SELECT *, lead(valid_from) OVER (PARTITION BY userId ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY userId ORDER BY valid_from) IS NULL AS is_current FROM v
