-- Paid-down, sold and purchased face per portfolio and security.
-- uses: classified_transactions
SELECT
    portfolio_name,
    cusip,
    count(*) AS transaction_count,
    coalesce(-sum(quantity) FILTER (tran_type = 'MBS PMT'), 0)::DECIMAL(30, 4) AS paydown_face,
    coalesce(sum(quantity) FILTER (tran_type = 'SELL'), 0)::DECIMAL(30, 4) AS sale_face,
    coalesce(sum(quantity) FILTER (tran_type = 'BUY'), 0)::DECIMAL(30, 4) AS purchase_face,
    max(trade_date) AS last_trade_date
FROM classified_transactions
WHERE cusip IS NOT NULL
GROUP BY ALL
