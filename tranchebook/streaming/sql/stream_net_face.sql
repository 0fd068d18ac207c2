-- The net change in face per portfolio and security over the live transactions.
-- uses: live_feed_transactions
SELECT
    profit_center_code,
    security_id,
    count(*) AS live_transactions,
    coalesce(sum(if(transaction_type = 'SELL', -quantity, quantity)), 0)::DECIMAL(30, 4) AS net_face
FROM live_feed_transactions
WHERE profit_center_code IS NOT NULL AND security_id IS NOT NULL
GROUP BY ALL
