-- DuckDB: user_envelope_records, over the landing tables registered as views.
WITH ok AS (
    SELECT response_id, json_extract(body, '$.users') AS arr FROM api_responses
    WHERE endpoint = 'users' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(json_extract(body, '$.users')) = 'ARRAY'
),
recs AS (SELECT response_id, i, json_extract(arr, '$[' || i || ']') AS r
         FROM (SELECT response_id, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM ok))
SELECT response_id, CAST(i AS INTEGER) AS record_pos, CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
       json_extract_string(r, '$.firstName') AS first_name, json_extract_string(r, '$.lastName') AS last_name,
       CAST(json_extract_string(r, '$.age') AS BIGINT) AS age, json_extract_string(r, '$.gender') AS gender, json_extract_string(r, '$.email') AS email,
       json_extract_string(r, '$.phone') AS phone, json_extract_string(r, '$.username') AS username,
       json_extract_string(r, '$.company.address.city') AS city, json_extract_string(r, '$.company.address.state') AS state,
       json_extract_string(r, '$.company.address.stateCode') AS state_code, json_extract_string(r, '$.company.address.country') AS country
FROM recs
