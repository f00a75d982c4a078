-- DuckDB: cart_line_unit_price, over the landing tables registered as views.
WITH cust AS (
    SELECT id AS userId, coalesce(firstName, '') AS first_name, coalesce(lastName, '') AS last_name,
           email, phone, company.address.city AS city, company.address.state AS state,
           company.address.country AS country, age, gender
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_no, pos_in_page,
           firstName NULLS FIRST, lastName NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, company.address.city NULLS FIRST, company.address.state NULLS FIRST, company.address.country NULLS FIRST) AS rn
          FROM user_feed)
    WHERE rn = 1
),
lines AS (
    SELECT DISTINCT id AS cart_id, userId, p.id AS product_id, p.title AS product_name,
           CASE WHEN regexp_full_match(regexp_replace(p.price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(p.price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS product_price,
           CASE WHEN regexp_full_match(regexp_replace(p.quantity, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(p.quantity, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS product_quantity,
           CASE WHEN regexp_full_match(regexp_replace(p.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(p.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS product_total,
           CASE WHEN regexp_full_match(regexp_replace(total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS cart_total,
           p.discountPercentage, p.discountedTotal
    FROM (SELECT id, userId, total, unnest(products) AS p FROM cart_feed)
    WHERE userId IS NOT NULL AND p.title IS NOT NULL
),
enriched AS (
    SELECT l.cart_id, l.userId, regexp_replace(c.first_name || ' ' || c.last_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_name,
           l.product_id, l.product_name, l.product_quantity, l.product_price, l.product_total, l.cart_total,
           c.email, c.phone, c.city, c.state, c.country
    FROM lines l LEFT JOIN cust c ON l.userId = c.userId
),
gold AS (SELECT * FROM enriched WHERE product_total IS NOT NULL)
SELECT cart_id, product_id, product_total, product_quantity,
       CASE WHEN product_quantity <> 0 THEN product_total / product_quantity END AS unit_price
FROM enriched
