-- Groups in which the feed and the file differ over the lookback period.
-- uses: live_feed_transactions
WITH bookings AS (
    SELECT portfolio_code, cusip, tran_type, trade_date, quantity, true AS in_file
    FROM bond_transactions
    UNION ALL
    SELECT profit_center_code, security_id, transaction_type, trade_date, quantity, false
    FROM live_feed_transactions
),
compared AS (
    SELECT
        portfolio_code, cusip, tran_type, trade_date,
        count(*) FILTER (in_file) AS file_rows,
        count(*) FILTER (NOT in_file) AS feed_rows,
        coalesce(sum(quantity) FILTER (in_file), 0)::DECIMAL(30, 4) AS file_quantity,
        coalesce(sum(quantity) FILTER (NOT in_file), 0)::DECIMAL(30, 4) AS feed_quantity
    FROM bookings
    WHERE trade_date BETWEEN DATE '2025-11-30' AND DATE '2026-01-30'
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN feed_rows = 0 THEN 'file_only'
        WHEN file_rows = 0 THEN 'feed_only'
        WHEN file_rows <> feed_rows THEN 'count_differs'
        ELSE 'quantity_differs'
    END AS status
FROM compared
WHERE file_rows <> feed_rows OR file_quantity <> feed_quantity
