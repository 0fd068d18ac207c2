-- Transactions that lack something that the report needs.
-- uses: classified_transactions
-- set: scope = true
SELECT
    source_order, portfolio_code, cusip, tran_type, quantity,
    concat_ws(
        ', ',
        if(cusip IS NULL, 'cusip', NULL),
        if(type IN ('BUY', 'SELL') AND maturity_date IS NULL, 'maturity_date', NULL),
        if(type IN ('BUY', 'SELL') AND price IS NULL, 'price', NULL),
        if(quantity IS NULL, 'quantity', NULL),
        if(security_description IS NULL, 'security_description', NULL),
        if(settle_date IS NULL, 'settle_date', NULL),
        if(type IN ('BUY', 'SELL') AND trade_date IS NULL, 'trade_date', NULL)
    ) AS missing_columns,
    missing_columns IN ('quantity', 'settle_date', 'quantity, settle_date') AS forms_line
FROM classified_transactions
WHERE missing_columns <> ''
