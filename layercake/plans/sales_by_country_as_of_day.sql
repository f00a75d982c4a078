-- DuckDB: sales_by_country_as_of_day, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed),
lines AS (SELECT userId, id AS cart_id, CAST(fetched_at AS DATE) AS fetch_date, CASE WHEN regexp_full_match(regexp_replace(p.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(p.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS t
          FROM (SELECT userId, id, fetched_at, unnest(products) AS p FROM pulls) WHERE userId IS NOT NULL),
ok AS (SELECT * FROM lines WHERE t IS NOT NULL),
days AS (SELECT DISTINCT userId, fetch_date FROM ok),
known AS (
    SELECT d.userId, d.fetch_date, u.company.address.country AS country,
           row_number() OVER (PARTITION BY d.userId, d.fetch_date
                              ORDER BY u.fetched_at DESC, u.page_no, u.pos_in_page) AS rn
    FROM days d JOIN user_feed u ON u.id = d.userId AND CAST(u.fetched_at AS DATE) <= d.fetch_date)
SELECT o.fetch_date, a.country, sum(o.t) AS total_sales, count(DISTINCT o.cart_id) AS carts
FROM ok o JOIN known a ON a.userId = o.userId AND a.fetch_date = o.fetch_date AND a.rn = 1
WHERE a.country IS NOT NULL GROUP BY 1, 2
