-- DuckDB: currency_mix_by_country, over the landing tables registered as views.
SELECT work_country AS country, currency_choice AS currency, count(*) AS responses FROM survey_responses GROUP BY 1, 2
