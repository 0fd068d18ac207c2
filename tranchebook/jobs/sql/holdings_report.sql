-- The lines of the eight holdings sections.
-- uses: enriched_positions, security_master, number_texts
WITH lines AS (
    SELECT DISTINCT
        cusip, issuer_name AS issuer, coupon_rate AS coupon, security_description,
        strftime(maturity_date, '%m-%d-%Y') AS maturity_date, spread, factor
    FROM enriched_positions
),
versions AS (
    SELECT DISTINCT
        cusip, tranche_rating, issue_date, market_price, nrsro_rating, nrsro, wal, par_sub,
        implied_dm, next_payment_date, non_call_date
    FROM security_master
),
printed AS (
    SELECT v.* REPLACE (
        CASE WHEN regexp_full_match(issue_date, '[0-9]{8}(\.0)?')
            THEN strftime(try_strptime(left(issue_date, 8), '%Y%m%d'), '%Y-%m-%d')
        END AS issue_date,
        n.number AS wal,
        par_sub / 100 AS par_sub,
        strftime(next_payment_date, '%m-%d-%Y') AS next_payment_date,
        strftime(non_call_date, '%m-%d-%Y') AS non_call_date
    )
    FROM versions v
    LEFT JOIN number_texts n ON n.text = v.wal
),
amounts AS (
    SELECT cusip, sum(current_face) AS face, sum(market_value) AS worth
    FROM enriched_positions
    WHERE $view IN ('All Portfolios', portfolio_name)
    GROUP BY cusip
)
SELECT
    tranche_rating,
    row_number() OVER (
        PARTITION BY tranche_rating
        ORDER BY
            security_description, cusip, issuer, coupon, maturity_date, spread, factor,
            issue_date, market_price, nrsro_rating, nrsro, wal, par_sub, implied_dm,
            next_payment_date, non_call_date
    ) AS line_no,
    lines.*,
    printed.* EXCLUDE (cusip, tranche_rating),
    coalesce(face, 0)::DECIMAL(30, 4) AS current_face,
    coalesce(worth, 0)::DECIMAL(30, 4) AS market_value
FROM lines
JOIN printed USING (cusip)
LEFT JOIN amounts USING (cusip)
