-- The true numbers of securities dealt in per view and month, which the sketches estimate.
-- uses: classified_transactions
-- set: scope = true
SELECT
    portfolio_view, trade_month, count(*) AS transaction_count, count(DISTINCT cusip) AS securities
FROM classified_transactions,
    unnest([portfolio_name, 'All Portfolios']) AS v(portfolio_view),
    unnest([strftime(trade_date, '%Y-%m'), 'All']) AS m(trade_month)
WHERE cusip IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL
