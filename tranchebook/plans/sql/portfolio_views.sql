-- Every setting of the portfolio selector.
-- uses: scoped_portfolios
SELECT 'All Portfolios' AS portfolio_view
UNION
SELECT portfolio_name FROM scoped_portfolios
