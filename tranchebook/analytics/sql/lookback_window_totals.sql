-- Totals over the lookback period of every month end with bookings.
-- uses: classified_transactions
WITH periods AS (
    SELECT DISTINCT
        last_day(trade_date) AS report_date,
        last_day(date_trunc('month', trade_date) - INTERVAL 2 MONTH) AS lookback_start
    FROM classified_transactions
)
SELECT
    report_date, portfolio_name, type, lookback_start,
    count(*) AS transaction_count,
    coalesce(sum(quantity), 0)::DECIMAL(30, 4) AS quantity,
    coalesce(sum(cost_proceeds), 0)::DECIMAL(30, 4) AS cost_proceeds
FROM classified_transactions
JOIN periods ON trade_date BETWEEN lookback_start AND report_date
GROUP BY ALL
