-- Each uncancelled trade's earliest booking and confirmation.
WITH bookings AS (
    SELECT txn_num, security_id, last_update_date_time AS booked_at, settle_date
    FROM feed_transactions
    WHERE last_update_date_time IS NOT NULL
        AND transaction_type IN ('BUY', 'SELL') AND NOT is_settled
    QUALIFY row_number() OVER (PARTITION BY txn_num ORDER BY last_update_date_time, record_no) = 1
),
outcomes AS (
    SELECT txn_num, min(last_update_date_time) FILTER (is_settled) AS confirmed_at
    FROM feed_transactions
    GROUP BY txn_num
    HAVING bool_or(is_canceled) IS NOT TRUE
)
SELECT
    *,
    CASE
        WHEN confirmed_at IS NULL THEN 'unconfirmed'
        WHEN (confirmed_at AT TIME ZONE 'UTC')::DATE > settle_date THEN 'late'
        ELSE 'settled'
    END AS status
FROM bookings
JOIN outcomes USING (txn_num)
