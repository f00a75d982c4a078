-- DuckDB: daily_cart_activity, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed),
d AS (SELECT CAST(fetched_at AS DATE) AS fetch_date, count(DISTINCT id) AS carts,
             CAST(sum(coalesce(len(products), 0)) AS BIGINT) AS lines,
             coalesce(sum(list_sum(list_filter(list_transform(products, lambda x: CASE WHEN regexp_full_match(regexp_replace(x.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(x.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END), lambda v: v IS NOT NULL))), 0)
               AS revenue
      FROM pulls GROUP BY 1)
SELECT *, CAST(sum(carts) OVER (ORDER BY fetch_date) AS BIGINT) AS running_carts FROM d
