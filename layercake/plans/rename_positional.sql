-- DuckDB: rename_positional, over the landing tables registered as views.
SELECT id, firstName AS first_name, lastName AS last_name, age, gender, email, phone, username,
       company.address.city AS city, company.address.state AS state, company.address.stateCode AS state_code,
       company.address.country AS country
FROM user_feed
