-- DuckDB: response_quarantine, over the landing tables registered as views.
SELECT * FROM (
    SELECT response_id, endpoint, http_status,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
                WHEN json_type(body) <> 'OBJECT'
                     OR coalesce(json_type(json_extract(body, '$.' || endpoint)), 'NULL') <> 'ARRAY' THEN 'no_records'
           END AS reason
    FROM api_responses) WHERE reason IS NOT NULL
