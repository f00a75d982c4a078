-- DuckDB: basket_size_distribution, over the landing tables registered as views.
WITH latest AS (
    SELECT id AS cart_id, userId, fetched_at, CAST(coalesce(len(products), 0) AS BIGINT) AS line_count,
           CASE WHEN regexp_full_match(regexp_replace(total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS cart_total,
           list_sum(list_filter(list_transform(products, lambda x: CASE WHEN regexp_full_match(regexp_replace(x.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(x.total, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END), lambda v: v IS NOT NULL)) AS line_total_sum,
           products
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC, page_no DESC,
                                       pos_in_page DESC, userId DESC NULLS LAST,
           total DESC NULLS LAST, products DESC NULLS LAST) AS rn FROM cart_feed)
    WHERE rn = 1
)
SELECT line_count AS lines, count(*) AS carts FROM latest GROUP BY line_count
