-- DuckDB: cast_to_date, over the landing tables registered as views.
SELECT submitted_at, CAST(submitted_at AS DATE) AS survey_date FROM survey_responses
