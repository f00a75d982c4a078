-- DuckDB: column_profile, over the landing tables registered as views.
SELECT 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values FROM user_feed
UNION ALL
SELECT 'first_name' AS column_name, count(*) AS rows, count(*) - count(firstName) AS nulls, count(DISTINCT firstName) AS distinct_values FROM user_feed
UNION ALL
SELECT 'last_name' AS column_name, count(*) AS rows, count(*) - count(lastName) AS nulls, count(DISTINCT lastName) AS distinct_values FROM user_feed
UNION ALL
SELECT 'age' AS column_name, count(*) AS rows, count(*) - count(age) AS nulls, count(DISTINCT age) AS distinct_values FROM user_feed
UNION ALL
SELECT 'gender' AS column_name, count(*) AS rows, count(*) - count(gender) AS nulls, count(DISTINCT gender) AS distinct_values FROM user_feed
UNION ALL
SELECT 'email' AS column_name, count(*) AS rows, count(*) - count(email) AS nulls, count(DISTINCT email) AS distinct_values FROM user_feed
UNION ALL
SELECT 'phone' AS column_name, count(*) AS rows, count(*) - count(phone) AS nulls, count(DISTINCT phone) AS distinct_values FROM user_feed
UNION ALL
SELECT 'username' AS column_name, count(*) AS rows, count(*) - count(username) AS nulls, count(DISTINCT username) AS distinct_values FROM user_feed
UNION ALL
SELECT 'city' AS column_name, count(*) AS rows, count(*) - count(company.address.city) AS nulls, count(DISTINCT company.address.city) AS distinct_values FROM user_feed
UNION ALL
SELECT 'state' AS column_name, count(*) AS rows, count(*) - count(company.address.state) AS nulls, count(DISTINCT company.address.state) AS distinct_values FROM user_feed
UNION ALL
SELECT 'state_code' AS column_name, count(*) AS rows, count(*) - count(company.address.stateCode) AS nulls, count(DISTINCT company.address.stateCode) AS distinct_values FROM user_feed
UNION ALL
SELECT 'country' AS column_name, count(*) AS rows, count(*) - count(company.address.country) AS nulls, count(DISTINCT company.address.country) AS distinct_values FROM user_feed
