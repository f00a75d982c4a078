-- DuckDB: flatten_structs, over the landing tables registered as views.
SELECT id,
       firstName,
       lastName,
       age,
       gender,
       email,
       phone,
       username,
       birthDate,
       address.address AS "address.address",
       address.city AS "address.city",
       address.state AS "address.state",
       address.stateCode AS "address.stateCode",
       address.postalCode AS "address.postalCode",
       address.country AS "address.country",
       company.department AS "company.department",
       company.name AS "company.name",
       company.title AS "company.title",
       company.address.address AS "company.address.address",
       company.address.city AS "company.address.city",
       company.address.state AS "company.address.state",
       company.address.stateCode AS "company.address.stateCode",
       company.address.postalCode AS "company.address.postalCode",
       company.address.country AS "company.address.country",
       fetched_at,
       page_no,
       pos_in_page
FROM user_feed
