-- DuckDB: cart_feed_stream_ingest, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed)
SELECT id AS cart_id, userId AS cart_userId, total AS cart_total, fetched_at, landed_at,
       CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS line_pos, unnest(products).id AS product_id,
       unnest(products).title AS title, unnest(products).price AS price, unnest(products).quantity AS quantity,
       unnest(products).total AS total, unnest(products).discountPercentage AS discountPercentage,
       unnest(products).discountedTotal AS discountedTotal
FROM pulls
