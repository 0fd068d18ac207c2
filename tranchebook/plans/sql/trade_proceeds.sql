-- Trades, face and cash per security, side and view.
-- uses: classified_transactions
SELECT
    cusip, type AS side, portfolio_view,
    count(*) AS trades,
    coalesce(sum(quantity), 0)::DECIMAL(30, 4) AS face_value,
    coalesce(sum(cost_proceeds), 0)::DECIMAL(30, 4) AS proceeds
FROM classified_transactions, unnest([portfolio_name, 'All Portfolios']) AS v(portfolio_view)
WHERE cusip IS NOT NULL AND type IN ('BUY', 'SELL')
GROUP BY ALL
