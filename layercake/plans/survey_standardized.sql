-- DuckDB: survey_standardized, over the landing tables registered as views.
WITH answers AS (
    SELECT submitted_at, work_country AS country, work_industry AS industry,
           regexp_replace(salary_text, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g') AS bare,
           CASE WHEN currency_choice = 'Other' THEN currency_write_in ELSE currency_choice END AS written
    FROM survey_responses
),
read AS (
    SELECT *, lower(upper(regexp_replace(country, '[^\p{L}\p{Nd}]+', '', 'g'))) AS country_key,
           lower(upper(regexp_replace(industry, '[^\p{L}\p{Nd}]+', '', 'g'))) AS industry_key
    FROM answers
),
country_counts AS (SELECT country_key, regexp_replace(country, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS spelling, count(*) AS n FROM read GROUP BY ALL),
country_best AS (SELECT country_key, first(spelling ORDER BY n DESC, spelling) AS spelling FROM country_counts WHERE country_key <> '' GROUP BY country_key),
industry_counts AS (SELECT industry_key, regexp_replace(industry, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS spelling, count(*) AS n FROM read GROUP BY ALL),
industry_best AS (SELECT industry_key, first(spelling ORDER BY n DESC, spelling) AS spelling FROM industry_counts WHERE industry_key <> '' GROUP BY industry_key)
SELECT submitted_at,
       CASE WHEN regexp_full_match(bare, '[$£€¥][+-]?(([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[kK]?|[+-]?(([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[kK]?[$£€¥]?')
            THEN CAST(regexp_replace(bare, '[,kK$£€¥]', '', 'g') AS DOUBLE) * (CASE WHEN bare ILIKE '%k%' THEN 1000 ELSE 1 END) END AS annual_salary,
       nullif(upper(regexp_replace(written, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS currency,
       CASE WHEN r.country_key IN ('us', 'usa', 'unitedstates', 'unitedstatesofamerica', 'america') THEN 'United States'
            WHEN r.country_key IN ('uk', 'unitedkingdom', 'greatbritain', 'england', 'scotland', 'wales', 'northernireland') THEN 'United Kingdom'
            ELSE c.spelling END AS country,
       i.spelling AS industry
FROM read r LEFT JOIN country_best c ON r.country_key = c.country_key LEFT JOIN industry_best i ON r.industry_key = i.industry_key
