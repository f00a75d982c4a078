-- DuckDB: sales_star_schema (the facts), over the landing tables registered as views.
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
v AS (SELECT userId, first_name, last_name, email, phone, city, state, country, fetched_at AS valid_from FROM f WHERE start),
latest AS (
    SELECT id AS cart_id, userId, fetched_at, products
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC, page_no DESC, pos_in_page DESC,
                                       userId DESC NULLS LAST, total DESC NULLS LAST, products DESC NULLS LAST) AS rn FROM cart_feed)
    WHERE rn = 1 AND userId IS NOT NULL
),
lines AS (SELECT cart_id, userId, fetched_at, unnest(products) AS l FROM latest),
typed AS (
    SELECT DISTINCT cart_id, userId, fetched_at, l.id AS product_id, l.title, l.discountPercentage, l.discountedTotal,
           CASE WHEN regexp_full_match(regexp_replace(l.price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(l.price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(regexp_replace(l.quantity, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(l.quantity, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS quantity,
           CASE WHEN regexp_full_match(regexp_replace(l.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(l.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS total
    FROM lines WHERE l.title IS NOT NULL
),
starts AS (SELECT userId, list(valid_from) AS valid_from FROM v GROUP BY userId)
SELECT cart_id, t.userId, coalesce(list_max(list_filter(valid_from, lambda x: x <= fetched_at)), list_min(valid_from)) AS customer_from,
       product_id, CAST(fetched_at AS DATE) AS order_date, quantity, total
FROM typed t LEFT JOIN starts s ON t.userId = s.userId
