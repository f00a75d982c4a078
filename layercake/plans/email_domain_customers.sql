-- DuckDB: email_domain_customers, over the landing tables registered as views.
WITH cust AS (
    SELECT id AS userId, coalesce(firstName, '') AS first_name, coalesce(lastName, '') AS last_name,
           email, phone, company.address.city AS city, company.address.state AS state,
           company.address.country AS country, age, gender
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_no, pos_in_page,
           firstName NULLS FIRST, lastName NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, company.address.city NULLS FIRST, company.address.state NULLS FIRST, company.address.country NULLS FIRST) AS rn
          FROM user_feed)
    WHERE rn = 1
)
SELECT lower(regexp_replace(split_part(email, '@', -1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS domain, count(*) AS customers
FROM cust WHERE email IS NOT NULL AND contains(email, '@') GROUP BY 1
