-- DuckDB: responses_per_day, over the landing tables registered as views.
SELECT survey_date, responses, CAST(sum(responses) OVER (ORDER BY survey_date) AS BIGINT) AS running_responses
FROM (SELECT CAST(submitted_at AS DATE) AS survey_date, count(*) AS responses FROM survey_responses GROUP BY 1)
