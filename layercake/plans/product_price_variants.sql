-- DuckDB: product_price_variants, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed),
plines AS (
    SELECT id AS cart_id, fetched_at, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS line_pos,
           unnest(products) AS p
    FROM pulls
),
v AS (SELECT p.id AS product_id, p.price AS price, CASE WHEN regexp_full_match(regexp_replace(p.price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(p.price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS pr FROM plines)
SELECT product_id, count(*) AS lines, count(DISTINCT price) AS price_texts,
       count(*) FILTER (WHERE pr IS NULL) AS unparsed, min(pr) AS min_price, max(pr) AS max_price
FROM v GROUP BY 1
