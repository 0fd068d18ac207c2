-- The sale section in the columns of the sale template.
-- uses: sale_report
SELECT
    line_no, cusip, issuer, security_description, trade_date, settle_dates AS settle_date,
    sale_price, face_value, NULL::VARCHAR AS broker
FROM sale_report
