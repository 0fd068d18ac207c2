-- Each month end's activity as it was known then and as it is known now, where the two differ.
WITH sides AS (
    SELECT close_date, unnest([true, false]) AS is_current
    FROM (SELECT DISTINCT last_day(received_at::DATE) AS close_date FROM feed_transactions)
),
chosen AS (
    SELECT *
    FROM sides
    JOIN feed_transactions ON is_current OR received_at::DATE <= close_date
    WHERE txn_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY close_date, is_current, txn_num
        ORDER BY last_update_date_time DESC NULLS LAST, record_no DESC
    ) = 1
)
SELECT
    close_date, portfolio_name, security_id AS cusip,
    CASE
        WHEN transaction_type = 'MBS PMT' THEN 'Paydown'
        WHEN transaction_type = 'CALL' THEN 'Call'
        WHEN transaction_type IN ('BUY', 'SELL') THEN transaction_type
        ELSE 'Other'
    END AS type,
    count(*) FILTER (NOT is_current) AS reported_rows,
    count(*) FILTER (is_current) AS current_rows,
    coalesce(sum(quantity) FILTER (NOT is_current), 0)::DECIMAL(30, 4) AS reported_quantity,
    coalesce(sum(quantity) FILTER (is_current), 0)::DECIMAL(30, 4) AS current_quantity
FROM chosen
JOIN portfolios ON profit_center_code = portfolio_code
WHERE is_canceled IS NOT TRUE
    AND trade_date BETWEEN last_day(close_date - INTERVAL 2 MONTH) AND close_date
GROUP BY ALL
HAVING reported_rows <> current_rows OR reported_quantity <> current_quantity
