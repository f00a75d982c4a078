-- DuckDB: product_revenue_moving_average, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed),
plines AS (
    SELECT id AS cart_id, fetched_at, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS line_pos,
           unnest(products) AS p
    FROM pulls
),
d AS (SELECT p.id AS product_id, CAST(fetched_at AS DATE) AS fetch_date,
             coalesce(sum(CASE WHEN regexp_full_match(regexp_replace(p.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(p.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END), 0) AS revenue FROM plines GROUP BY 1, 2)
SELECT a.product_id, a.fetch_date, a.revenue, sum(b.revenue) / 7 AS revenue_7d_avg
FROM d a JOIN d b ON a.product_id = b.product_id AND b.fetch_date BETWEEN a.fetch_date - 6 AND a.fetch_date
GROUP BY a.product_id, a.fetch_date, a.revenue
