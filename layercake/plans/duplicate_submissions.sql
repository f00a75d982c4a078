-- DuckDB: duplicate_submissions, over the landing tables registered as views.
SELECT submitted_at, job_title, salary_text, count(*) AS copies FROM survey_responses
GROUP BY submitted_at, age_band, work_industry, job_title, job_title_note, salary_text, extra_pay_text, currency_choice, currency_write_in, income_note, work_country, work_state, work_city, years_overall, years_in_field, education, gender, race HAVING count(*) >= 2
