-- Replies, rejects, records and securities per endpoint and date.
-- uses: feed_response_rejects, feed_objects
SELECT
    r.endpoint,
    r.request_date,
    count(DISTINCT r.response_id) AS replies,
    count(reason) AS rejected,
    count(record_pos) AS records,
    count(DISTINCT record ->> 'securityId') AS securities
FROM feed_responses r
LEFT JOIN feed_response_rejects USING (response_id)
LEFT JOIN feed_objects USING (response_id)
GROUP BY r.endpoint, r.request_date
