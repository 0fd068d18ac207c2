-- The section of maturities, paydowns, redemptions and calls.
-- uses: transaction_ledger, security_master
WITH settled AS (
    SELECT type, cusip, security_description, settle_date, min(source_order) AS first_booked
    FROM transaction_ledger
    WHERE type IN ($paydown_types) AND cusip IS NOT NULL AND security_description IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT
        type, cusip, security_description,
        coalesce(string_agg(settle_date, ', ' ORDER BY first_booked), '') AS settle_dates
    FROM settled
    GROUP BY ALL
),
faces AS (
    SELECT cusip, -sum(quantity) AS face
    FROM transaction_ledger
    WHERE type = 'Paydown' AND $view IN ('All Portfolios', portfolio_name)
    GROUP BY cusip
)
SELECT
    row_number() OVER (
        ORDER BY type, cusip, security_description, issuer_name, tranche_rating
    ) AS line_no,
    type, cusip, security_description, settle_dates, issuer_name AS issuer, tranche_rating,
    coalesce(face, 0)::DECIMAL(30, 4) AS face_value
FROM lines
JOIN (SELECT DISTINCT cusip, issuer_name, tranche_rating FROM security_master) USING (cusip)
LEFT JOIN faces USING (cusip)
