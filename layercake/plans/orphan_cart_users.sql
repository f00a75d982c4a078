-- DuckDB: orphan_cart_users, over the landing tables registered as views.
SELECT userId, count(DISTINCT id) AS carts FROM cart_feed
WHERE userId IS NOT NULL AND userId NOT IN (SELECT id FROM user_feed) GROUP BY userId
