-- The lots in scope whose market value is not 0, with a numeric coupon.
-- uses: scoped_portfolios, number_texts
SELECT
    h.* REPLACE (
        n.number AS coupon_rate,
        if(isnan(spread), NULL, spread) AS spread,
        if(isnan(factor), NULL, factor) AS factor,
        if(isnan(yield_rate), NULL, yield_rate) AS yield_rate
    ),
    portfolio_name
FROM bond_holdings h
JOIN scoped_portfolios USING (portfolio_code)
LEFT JOIN number_texts n ON n.text = h.coupon_rate
WHERE market_value IS DISTINCT FROM 0
