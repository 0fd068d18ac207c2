-- The replies that give no data, with the first reason that applies.
SELECT
    response_id, endpoint, request_date, http_status,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
        WHEN payload IS NULL OR NOT json_valid(payload) THEN 'bad_json'
        WHEN json_type(payload, '/' || endpoint) IS DISTINCT FROM 'ARRAY' THEN 'missing_key'
    END AS reason
FROM feed_responses
WHERE reason IS NOT NULL
