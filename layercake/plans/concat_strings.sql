-- DuckDB: concat_strings, over the landing tables registered as views.
SELECT id, firstName AS first_name, lastName AS last_name, regexp_replace(firstName || ' ' || lastName, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_name
FROM user_feed
