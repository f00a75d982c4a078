-- DuckDB: explode_with_parent, over the landing tables registered as views.
SELECT unnest(products).id AS id, unnest(products).title AS title, unnest(products).price AS price,
       unnest(products).quantity AS quantity, unnest(products).total AS total,
       unnest(products).discountPercentage AS discountPercentage, unnest(products).discountedTotal AS discountedTotal,
       unnest(products).thumbnail AS thumbnail,
       CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS line_pos, id AS cart_id, userId AS cart_userId,
       total AS cart_total
FROM cart_feed
