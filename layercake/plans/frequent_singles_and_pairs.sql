-- DuckDB: product sets of one or two items in at least max(3, ceil(0.002 * T)) of the T non-empty
-- latest-pull baskets, over the landing tables registered as views.
WITH latest AS (
    SELECT id, products FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC, page_no DESC,
                                     pos_in_page DESC, userId DESC NULLS LAST,
           total DESC NULLS LAST, products DESC NULLS LAST) AS rn FROM cart_feed) WHERE rn = 1
),
items AS (SELECT DISTINCT id, unnest(products).id AS pid FROM latest),
baskets AS (SELECT DISTINCT id FROM items WHERE pid IS NOT NULL),
need AS (SELECT greatest(3, CAST(ceil(0.002 * count(*)) AS BIGINT)) AS s FROM baskets),
kept AS (SELECT * FROM items WHERE pid IS NOT NULL),
singles AS (SELECT [pid] AS items, count(*) AS carts FROM kept GROUP BY pid),
pairs AS (SELECT [a.pid, b.pid] AS items, count(*) AS carts
          FROM kept a JOIN kept b ON a.id = b.id AND a.pid < b.pid GROUP BY a.pid, b.pid)
SELECT items, carts FROM (SELECT * FROM singles UNION ALL SELECT * FROM pairs), need WHERE carts >= s
