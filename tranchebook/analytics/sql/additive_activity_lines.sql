-- Activity lines with their own amounts.
-- uses: classified_transactions
SELECT
    type, cusip, trade_date, price,
    count(*) AS transaction_count,
    count(DISTINCT portfolio_name) AS portfolio_count,
    coalesce(sum(quantity), 0)::DECIMAL(30, 4) AS quantity,
    coalesce(sum(cost_proceeds), 0)::DECIMAL(30, 4) AS cost_proceeds,
    min(settle_date) AS first_settle_date,
    max(settle_date) AS last_settle_date
FROM classified_transactions
GROUP BY ALL
