-- DuckDB: alias_headers, over the landing tables registered as views.
SELECT submitted_at AS survey_date, age_band AS age_range, work_industry AS industry, job_title,
       job_title_note AS job_title_context, salary_text AS annual_salary, extra_pay_text AS additional_compensation,
       currency_choice AS currency, currency_write_in AS other_currency, income_note AS income_context,
       work_country AS country, work_state AS us_state, work_city AS city, years_overall AS total_years_experience,
       years_in_field AS field_years_experience, education AS education_level, gender, race
FROM survey_responses
