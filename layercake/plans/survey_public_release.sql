-- DuckDB: survey_public_release, over the landing tables registered as views.
WITH answers AS (SELECT work_country AS country, gender, age_band AS age_range, work_industry AS industry, education AS education_level, years_overall AS total_years_experience, work_state AS us_state, work_city AS city, salary_text AS annual_salary, currency_choice AS currency
             FROM (SELECT DISTINCT * FROM survey_responses)),
at_8 AS (SELECT *, count(*) OVER (PARTITION BY country, gender, age_range, industry, education_level, total_years_experience, us_state, city) AS alike_8 FROM answers),
at_7 AS (SELECT *, count(*) OVER (PARTITION BY country, gender, age_range, industry, education_level, total_years_experience, us_state) AS alike_7 FROM at_8 WHERE alike_8 < 5),
at_6 AS (SELECT *, count(*) OVER (PARTITION BY country, gender, age_range, industry, education_level, total_years_experience) AS alike_6 FROM at_7 WHERE alike_7 < 5),
at_5 AS (SELECT *, count(*) OVER (PARTITION BY country, gender, age_range, industry, education_level) AS alike_5 FROM at_6 WHERE alike_6 < 5),
at_4 AS (SELECT *, count(*) OVER (PARTITION BY country, gender, age_range, industry) AS alike_4 FROM at_5 WHERE alike_5 < 5),
at_3 AS (SELECT *, count(*) OVER (PARTITION BY country, gender, age_range) AS alike_3 FROM at_4 WHERE alike_4 < 5),
at_2 AS (SELECT *, count(*) OVER (PARTITION BY country, gender) AS alike_2 FROM at_3 WHERE alike_3 < 5),
at_1 AS (SELECT *, count(*) OVER (PARTITION BY country) AS alike_1 FROM at_2 WHERE alike_2 < 5),
at_0 AS (SELECT *, count(*) OVER () AS alike_0 FROM at_1 WHERE alike_1 < 5)
SELECT country, gender, age_range, industry, education_level, total_years_experience, us_state, city, 8 AS answers_kept, annual_salary, currency FROM at_8 WHERE alike_8 >= 5
UNION ALL
SELECT country, gender, age_range, industry, education_level, total_years_experience, us_state, NULL AS city, 7 AS answers_kept, annual_salary, currency FROM at_7 WHERE alike_7 >= 5
UNION ALL
SELECT country, gender, age_range, industry, education_level, total_years_experience, NULL AS us_state, NULL AS city, 6 AS answers_kept, annual_salary, currency FROM at_6 WHERE alike_6 >= 5
UNION ALL
SELECT country, gender, age_range, industry, education_level, NULL AS total_years_experience, NULL AS us_state, NULL AS city, 5 AS answers_kept, annual_salary, currency FROM at_5 WHERE alike_5 >= 5
UNION ALL
SELECT country, gender, age_range, industry, NULL AS education_level, NULL AS total_years_experience, NULL AS us_state, NULL AS city, 4 AS answers_kept, annual_salary, currency FROM at_4 WHERE alike_4 >= 5
UNION ALL
SELECT country, gender, age_range, NULL AS industry, NULL AS education_level, NULL AS total_years_experience, NULL AS us_state, NULL AS city, 3 AS answers_kept, annual_salary, currency FROM at_3 WHERE alike_3 >= 5
UNION ALL
SELECT country, gender, NULL AS age_range, NULL AS industry, NULL AS education_level, NULL AS total_years_experience, NULL AS us_state, NULL AS city, 2 AS answers_kept, annual_salary, currency FROM at_2 WHERE alike_2 >= 5
UNION ALL
SELECT country, NULL AS gender, NULL AS age_range, NULL AS industry, NULL AS education_level, NULL AS total_years_experience, NULL AS us_state, NULL AS city, 1 AS answers_kept, annual_salary, currency FROM at_1 WHERE alike_1 >= 5
UNION ALL
SELECT NULL AS country, NULL AS gender, NULL AS age_range, NULL AS industry, NULL AS education_level, NULL AS total_years_experience, NULL AS us_state, NULL AS city, 0 AS answers_kept, annual_salary, currency FROM at_0 WHERE alike_0 >= 5
