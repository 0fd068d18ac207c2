-- The live feed transactions in scope and in the lookback period.
-- uses: live_feed_transactions, scoped_portfolios
SELECT
    portfolio_code, transaction_type AS tran_type, security_id AS cusip,
    security_desc AS security_description, trade_date, settle_date, maturity_date, quantity,
    if(isnan(trade_price), NULL, trade_price) AS price,
    cost_proceeds,
    if(isnan(coupon_rate), NULL, coupon_rate) AS coupon_rate,
    portfolio_name
FROM live_feed_transactions
JOIN scoped_portfolios ON profit_center_code = portfolio_code
WHERE trade_date BETWEEN DATE '2025-11-30' AND DATE '2026-01-30'
