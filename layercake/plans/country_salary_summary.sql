-- DuckDB: country_salary_summary, over the landing tables registered as views.
WITH silver AS (
    SELECT CAST(submitted_at AS DATE) AS survey_date, age_band AS age_range, work_industry AS industry, job_title,
           job_title_note AS job_title_context, salary_text AS annual_salary, extra_pay_text AS additional_compensation,
           currency_choice AS currency, currency_write_in AS other_currency, income_note AS income_context,
           work_country AS country, work_state AS us_state, work_city AS city, years_overall AS total_years_experience,
           years_in_field AS field_years_experience, education AS education_level, gender, race
    FROM survey_responses
),
sal AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(annual_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(annual_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS salary FROM silver WHERE (CASE WHEN regexp_full_match(regexp_replace(annual_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') THEN CAST(regexp_replace(annual_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL)
SELECT country, avg(salary) AS average_salary, count(salary) AS employee_count
FROM sal WHERE country IS NOT NULL GROUP BY country
