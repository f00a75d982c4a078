-- DuckDB: discount_by_product, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed),
plines AS (
    SELECT id AS cart_id, fetched_at, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS line_pos,
           unnest(products) AS p
    FROM pulls
)
SELECT p.id AS product_id, count(*) AS lines, avg(p.discountPercentage) AS avg_discount,
       min(p.discountPercentage) AS min_discount, max(p.discountPercentage) AS max_discount
FROM plines GROUP BY 1
