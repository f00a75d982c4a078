-- DuckDB: distinct_rows, over the landing tables registered as views.
SELECT DISTINCT * FROM cart_feed
