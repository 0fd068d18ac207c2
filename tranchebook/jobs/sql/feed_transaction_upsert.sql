-- Each transaction's current version after the landed replies were merged into the history.
-- uses: feed_transaction_records
WITH versions AS (
    SELECT *, false AS is_incoming FROM feed_transactions
    UNION ALL BY NAME
    SELECT *, true AS is_incoming FROM feed_transaction_records
)
SELECT
    txn_num, last_update_date_time, is_canceled, is_settled, profit_center_code, transaction_type,
    security_id, trade_date, settle_date, quantity, trade_price, cost_proceeds,
    CASE
        WHEN NOT is_incoming THEN 'kept'
        WHEN bool_and(is_incoming) OVER (PARTITION BY txn_num) THEN 'inserted'
        ELSE 'replaced'
    END AS outcome
FROM versions
WHERE txn_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY txn_num
    ORDER BY
        last_update_date_time DESC NULLS LAST, is_incoming DESC,
        record_no DESC, response_id DESC, record_pos DESC
) = 1
