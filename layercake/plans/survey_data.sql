-- DuckDB: survey_data, over the landing tables registered as views.
SELECT * FROM survey_responses
