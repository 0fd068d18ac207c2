-- The twelve sections in one table, with placeholders for empty sale and holdings sections.
-- uses: manager_list, paydown_report, sale_report, purchase_report, holdings_report
WITH tranches AS (
    SELECT (place + 4)::INTEGER AS section_no, tranche_rating
    FROM unnest(['AAA', 'AA', 'A', 'BBB', 'BB', 'B', 'CCC', 'NR'])
        WITH ORDINALITY AS t(tranche_rating, place)
),
sections (section_no, title, padded) AS (
    VALUES
        (1, NULL, false),
        (2, 'Maturity/Paydown/Redemption/Call Report', false),
        (3, 'Sale Transactions', $sales_by_description),
        (4, 'Purchase Transaction Report', false)
    UNION ALL
    SELECT section_no, 'CLO/ABS Debt - ' || tranche_rating, true FROM tranches
),
lines AS (
    SELECT 1 AS section_no, * FROM manager_list
    UNION ALL BY NAME SELECT 2 AS section_no, * FROM paydown_report
    UNION ALL BY NAME SELECT 3 AS section_no, * FROM sale_report
    UNION ALL BY NAME SELECT 4 AS section_no, * FROM purchase_report
    UNION ALL BY NAME SELECT * FROM holdings_report JOIN tranches USING (tranche_rating)
)
SELECT
    section_no, coalesce(lines.line_no, 1) AS line_no, title,
    lines.line_no IS NULL AS is_placeholder,
    manager, type, cusip, security_description, issuer, tranche_rating, settle_dates, trade_date,
    maturity_date, sale_price, purchase_price, market_price, face_value, coupon, spread, factor,
    issue_date, nrsro_rating, nrsro, wal, par_sub, implied_dm, next_payment_date, non_call_date,
    current_face, market_value
FROM sections
LEFT JOIN lines USING (section_no)
WHERE padded OR lines.line_no IS NOT NULL
