-- The feed's positions in scope at the end of 2025.
-- uses: scoped_portfolios
SELECT
    as_of_date, portfolio_code, portfolio_name, security_id, current_face,
    if(isnan(market_price), NULL, market_price) AS market_price,
    if(isnan(wal), NULL, wal) AS wal,
    if(isnan(dm), NULL, dm) AS dm,
    portfolio_manager, issuer_name
FROM feed_positions
JOIN scoped_portfolios ON portfolio = portfolio_code
WHERE as_of_date = DATE '2025-12-31'
