-- The feed's transactions in scope and in the lookback period.
-- uses: feed_transaction_records, scoped_portfolios
SELECT
    portfolio_code, transaction_type AS tran_type, security_id AS cusip,
    security_desc AS security_description, trade_date, settle_date, maturity_date, quantity,
    trade_price AS price, cost_proceeds, coupon_rate, portfolio_name
FROM feed_transaction_records
JOIN scoped_portfolios ON profit_center_code = portfolio_code
WHERE request_date = DATE '2026-01-30' AND trade_date BETWEEN DATE '2025-11-30' AND request_date
