-- DuckDB: stream_daily_revenue, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed),
r AS (SELECT CAST(CAST(fetched_at AS DATE) AS TIMESTAMP) AS window_start, id,
             list_sum(list_filter(list_transform(products, lambda x: CASE WHEN regexp_full_match(regexp_replace(x.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(x.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END), lambda v: v IS NOT NULL)) AS rev
      FROM pulls)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, count(DISTINCT id) AS carts,
       coalesce(sum(rev), 0) AS revenue
FROM r GROUP BY window_start
