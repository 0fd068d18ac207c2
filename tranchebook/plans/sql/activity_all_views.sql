-- Paid-down, sold and purchased face of every security in every view of the accounts.
-- uses: classified_transactions, portfolio_views
-- set: scope = profile = 'accounts'
SELECT
    cusip,
    portfolio_view,
    coalesce(-sum(face) FILTER (tran_type = 'MBS PMT'), 0)::DECIMAL(30, 4) AS paydown_face,
    coalesce(sum(face) FILTER (tran_type = 'SELL'), 0)::DECIMAL(30, 4) AS sale_face,
    coalesce(sum(face) FILTER (tran_type = 'BUY'), 0)::DECIMAL(30, 4) AS purchase_face
FROM (
    SELECT *, if(portfolio_view IN ('All Portfolios', portfolio_name), quantity, NULL) AS face
    FROM classified_transactions, portfolio_views
)
WHERE cusip IS NOT NULL
GROUP BY ALL
