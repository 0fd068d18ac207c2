-- The sale section.
-- uses: trade_lines
SELECT
    row_number() OVER (
        ORDER BY
            if($sales_by_description, security_description, cusip), cusip, security_description,
            trade_date, maturity_date, price, issuer, tranche_rating, market_price
    ) AS line_no,
    cusip, security_description, trade_date, maturity_date, price AS sale_price, settle_dates,
    issuer, tranche_rating, market_price, face_value
FROM trade_lines
WHERE type = 'SELL'
