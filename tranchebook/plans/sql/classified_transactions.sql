-- The transactions in scope with their portfolio name and type.
-- uses: scoped_portfolios
SELECT
    * REPLACE (
        if(isnan(coupon_rate), NULL, coupon_rate) AS coupon_rate,
        if(isnan(price), NULL, price) AS price
    ),
    CASE
        WHEN tran_type = 'MBS PMT' THEN 'Paydown'
        WHEN tran_type = 'CALL' THEN 'Call'
        WHEN tran_type IN ('BUY', 'SELL') THEN tran_type
        ELSE 'Other'
    END AS type
FROM bond_transactions
JOIN scoped_portfolios USING (portfolio_code)
