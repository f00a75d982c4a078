-- DuckDB: users_without_carts, over the landing tables registered as views.
SELECT DISTINCT id AS userId FROM user_feed
WHERE id NOT IN (SELECT userId FROM cart_feed WHERE userId IS NOT NULL)
