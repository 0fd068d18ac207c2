-- The purchases and sales of all portfolios that are complete and no reversals.
SELECT *
FROM bond_transactions
SEMI JOIN portfolios USING (portfolio_code)
WHERE tran_type IN ('BUY', 'SELL')
    AND quantity > 0 AND cusip IS NOT NULL AND trade_date IS NOT NULL AND isfinite(price)
