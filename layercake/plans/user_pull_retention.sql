-- DuckDB: user_pull_retention, over the landing tables registered as views.
WITH weeks AS (SELECT DISTINCT id AS userId, CAST(date_trunc('week', fetched_at) AS DATE) AS week FROM user_feed),
first AS (SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY userId)
SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS users
FROM weeks w JOIN first f ON w.userId = f.userId
GROUP BY 1, 2
