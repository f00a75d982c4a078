-- DuckDB: select_columns, over the landing tables registered as views.
SELECT id, firstName, lastName, age, gender, email, phone, username,
       company.address.city AS "company.address.city",
       company.address.state AS "company.address.state",
       company.address.stateCode AS "company.address.stateCode",
       company.address.country AS "company.address.country"
FROM user_feed
