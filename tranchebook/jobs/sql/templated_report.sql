-- One row per line of the strategy report and label of the brief template.
-- uses: strategy_report, paydown_weighted_coupon, trade_proceeds
WITH lines AS (
    SELECT
        r.* REPLACE (coalesce(r.market_value, t.proceeds) AS market_value),
        c.weighted_coupon,
        CASE
            WHEN section_no = 1 THEN ['Manager Name']
            WHEN section_no = 2
                THEN ['Type', 'Cusip', 'Issuer', 'Settle Date', 'Coupon Rate', 'Face Value']
            WHEN section_no <= 4 THEN [
                'Cusip', 'Trade Date', 'Sale Price', 'Purchase Price', 'Face Value', 'Market Value'
            ]
            ELSE [
                'Security Description', 'Cusip', 'NRSRO Rating', 'WAL', 'Current Face',
                'Market Value'
            ]
        END AS labels
    FROM strategy_report r
    LEFT JOIN paydown_weighted_coupon c USING (type, cusip, security_description)
    LEFT JOIN trade_proceeds t
        ON t.cusip = r.cusip AND portfolio_view = 'All Portfolios'
        AND side = CASE section_no WHEN 3 THEN 'SELL' WHEN 4 THEN 'BUY' END
)
SELECT
    section_no, line_no, column_no::INTEGER AS column_no, label,
    CASE label
        WHEN 'Manager Name' THEN manager
        WHEN 'Type' THEN type
        WHEN 'Cusip' THEN cusip
        WHEN 'Issuer' THEN issuer
        WHEN 'Settle Date' THEN settle_dates
        WHEN 'Trade Date' THEN trade_date
        WHEN 'Security Description' THEN security_description
        WHEN 'NRSRO Rating' THEN nrsro_rating
    END AS text_value,
    CASE label
        WHEN 'Coupon Rate' THEN weighted_coupon
        WHEN 'Sale Price' THEN sale_price
        WHEN 'Purchase Price' THEN purchase_price
        WHEN 'WAL' THEN wal
    END AS number_value,
    CASE label
        WHEN 'Face Value' THEN face_value
        WHEN 'Current Face' THEN current_face
        WHEN 'Market Value' THEN market_value
    END AS amount_value
FROM (SELECT *, unnest(labels) AS label, generate_subscripts(labels, 1) AS column_no FROM lines)
