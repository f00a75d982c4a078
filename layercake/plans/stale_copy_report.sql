-- DuckDB: stale_copy_report, over the landing tables registered as views.
SELECT userId, pull_date, copies, versions FROM (
    SELECT id AS userId, CAST(fetched_at AS DATE) AS pull_date, count(*) AS copies,
           count(DISTINCT (id, firstName, lastName, age, gender, email, phone, username, birthDate, address, company, fetched_at)) AS versions
    FROM user_feed GROUP BY 1, 2) WHERE versions > 1
