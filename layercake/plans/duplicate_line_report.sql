-- DuckDB: duplicate_line_report, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed)
SELECT id AS cart_id, fetched_at, CAST(coalesce(len(products), 0) AS BIGINT) AS lines,
       CAST(coalesce(len(list_distinct(products)), 0) AS BIGINT) AS distinct_lines
FROM pulls WHERE coalesce(len(products), 0) <> coalesce(len(list_distinct(products)), 0)
