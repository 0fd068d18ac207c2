-- The classified transactions with printed dates.
-- uses: classified_transactions
SELECT
    source_order, portfolio_code, portfolio_name, cusip, type, security_description, coupon_rate,
    strftime(trade_date, '%m-%d-%Y') AS trade_date,
    strftime(settle_date, '%m-%d-%Y') AS settle_date,
    strftime(maturity_date, '%m-%d-%Y') AS maturity_date,
    quantity, price, cost_proceeds
FROM classified_transactions
