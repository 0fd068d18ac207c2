-- How many records of each endpoint and date carry each field.
-- uses: feed_objects
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint, request_date) AS records_total
    FROM feed_objects
)
SELECT
    endpoint, request_date, field_name,
    count(*) AS records_with_field,
    count(*) FILTER (json_type(record, '/' || field_name) = 'NULL') AS records_null,
    records_total
FROM records, unnest(list_distinct(json_keys(record))) AS f(field_name)
GROUP BY ALL
