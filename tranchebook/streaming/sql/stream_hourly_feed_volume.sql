-- Versions, repeats and late arrivals per UTC hour of update.
WITH versions AS (
    SELECT last_update_date_time AS updated, count(*) AS deliveries, min(received_at) AS received
    FROM feed_transactions
    WHERE txn_num IS NOT NULL AND last_update_date_time IS NOT NULL
    GROUP BY txn_num, last_update_date_time
)
SELECT
    date_trunc('hour', updated AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS versions,
    (sum(deliveries) - count(*))::BIGINT AS repeats,
    count(*) FILTER (received > updated + INTERVAL 3600 SECOND) AS late_versions
FROM versions
GROUP BY hour_start
