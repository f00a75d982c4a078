-- DuckDB: user_first_last_seen, over the landing tables registered as views.
SELECT id AS userId, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT CAST(fetched_at AS DATE)) AS pulls, count(*) AS rows FROM user_feed GROUP BY id
