-- The objects in the lists of all accepted replies, with their places.
-- uses: feed_response_rejects
WITH lists AS MATERIALIZED (
    SELECT response_id, endpoint, request_date, payload
    FROM feed_responses
    ANTI JOIN feed_response_rejects USING (response_id)
)
SELECT response_id, place::INTEGER AS record_pos, endpoint, request_date, record
FROM lists,
    unnest(json_extract(payload, '/' || endpoint)::JSON[]) WITH ORDINALITY AS e(record, place)
WHERE json_type(record) = 'OBJECT'
