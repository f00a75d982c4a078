-- DuckDB: user_attribute_changes, over the landing tables registered as views.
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
l AS (SELECT *, lag(first_name) OVER w AS o_first_name, lag(last_name) OVER w AS o_last_name, lag(email) OVER w AS o_email, lag(phone) OVER w AS o_phone, lag(city) OVER w AS o_city, lag(state) OVER w AS o_state, lag(country) OVER w AS o_country, lag(pull_date) OVER w IS NOT NULL AS has_prev FROM pr
      WINDOW w AS (PARTITION BY userId ORDER BY pull_date))
SELECT userId, fetched_at, 'first_name' AS attribute, o_first_name AS old_value, first_name AS new_value FROM l WHERE has_prev AND first_name IS DISTINCT FROM o_first_name
UNION ALL SELECT userId, fetched_at, 'last_name' AS attribute, o_last_name AS old_value, last_name AS new_value FROM l WHERE has_prev AND last_name IS DISTINCT FROM o_last_name
UNION ALL SELECT userId, fetched_at, 'email' AS attribute, o_email AS old_value, email AS new_value FROM l WHERE has_prev AND email IS DISTINCT FROM o_email
UNION ALL SELECT userId, fetched_at, 'phone' AS attribute, o_phone AS old_value, phone AS new_value FROM l WHERE has_prev AND phone IS DISTINCT FROM o_phone
UNION ALL SELECT userId, fetched_at, 'city' AS attribute, o_city AS old_value, city AS new_value FROM l WHERE has_prev AND city IS DISTINCT FROM o_city
UNION ALL SELECT userId, fetched_at, 'state' AS attribute, o_state AS old_value, state AS new_value FROM l WHERE has_prev AND state IS DISTINCT FROM o_state
UNION ALL SELECT userId, fetched_at, 'country' AS attribute, o_country AS old_value, country AS new_value FROM l WHERE has_prev AND country IS DISTINCT FROM o_country
