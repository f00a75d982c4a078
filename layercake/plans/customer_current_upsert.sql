-- DuckDB: customer_current_upsert, over the landing tables registered as views.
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
)
SELECT userId, first_name, last_name, email, phone, city, state, country, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY pull_date DESC) AS rk FROM pr) WHERE rk = 1
