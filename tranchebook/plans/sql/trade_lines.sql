-- The unnumbered lines of the sale and purchase sections.
-- uses: transaction_ledger, security_master
WITH settled AS (
    SELECT
        type, cusip, security_description, trade_date, maturity_date, price, settle_date,
        min(source_order) AS first_booked
    FROM transaction_ledger
    WHERE type IN ('BUY', 'SELL')
        AND cusip IS NOT NULL AND security_description IS NOT NULL
        AND trade_date IS NOT NULL AND maturity_date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT
        type, cusip, security_description, trade_date, maturity_date, price,
        coalesce(string_agg(settle_date, ', ' ORDER BY first_booked), '') AS settle_dates
    FROM settled
    GROUP BY ALL
),
faces AS (
    SELECT type, cusip, sum(quantity) AS face
    FROM transaction_ledger
    WHERE $view IN ('All Portfolios', portfolio_name)
    GROUP BY ALL
),
versions AS (
    SELECT DISTINCT cusip, issuer_name AS issuer, tranche_rating, market_price FROM security_master
)
SELECT * EXCLUDE (face), coalesce(face, 0)::DECIMAL(30, 4) AS face_value
FROM lines
JOIN versions USING (cusip)
LEFT JOIN faces USING (type, cusip)
