-- DuckDB: race_option_counts, over the landing tables registered as views.
SELECT o.option, count(r.race) AS responses
FROM (VALUES ('White'), ('Asian'), ('Black'), ('Hispanic, Latino or Spanish origin'), ('Middle Eastern or North African'), ('Indigenous'), ('Prefer to self-describe')) o(option)
LEFT JOIN survey_responses r ON contains(', ' || r.race || ', ', ', ' || o.option || ', ')
GROUP BY o.option
