-- DuckDB: measure_parse_failures, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed),
plines AS (
    SELECT id AS cart_id, fetched_at, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS line_pos,
           unnest(products) AS p
    FROM pulls
),
v AS (SELECT 'price' AS measure, p.price AS raw_value FROM plines
      UNION ALL SELECT 'quantity', p.quantity FROM plines
      UNION ALL SELECT 'total', p.total FROM plines
      UNION ALL SELECT 'cart_total', total FROM pulls)
SELECT measure, raw_value, count(*) AS occurrences FROM v
WHERE raw_value IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(raw_value, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(raw_value, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NULL GROUP BY 1, 2
