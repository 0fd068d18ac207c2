-- Each open lot with each version of its security's attributes, and its bands.
-- uses: open_lots, security_master, number_texts
WITH versions AS (
    SELECT DISTINCT attribute_cusip, $position_attributes FROM security_master
),
joined AS (
    SELECT
        portfolio_code, portfolio_name, cusip, current_face, market_value, original_cost,
        issuer_name, coupon_rate, security_description, maturity_date, spread, factor, $lot_column,
        v.* EXCLUDE (attribute_cusip) REPLACE (n.number AS wal)
    FROM open_lots
    LEFT JOIN versions v ON cusip IS NOT DISTINCT FROM attribute_cusip
    LEFT JOIN number_texts n ON n.text = v.wal
)
SELECT
    *,
    CASE
        WHEN wal < 2 THEN '0<2'
        WHEN wal < 4 THEN '2<4'
        WHEN wal < 6 THEN '4<6'
        WHEN wal < 8 THEN '6<8'
        WHEN wal < 10 THEN '8<10'
        WHEN wal >= 10 THEN '10+'
        ELSE 'unknown'
    END AS wal_range,
    CASE
        WHEN coupon_rate < 3 THEN '0<3'
        WHEN coupon_rate < 4 THEN '3<4'
        WHEN coupon_rate < 5 THEN '4<5'
        WHEN coupon_rate < 6 THEN '5<6'
        WHEN coupon_rate < 7 THEN '6<7'
        WHEN coupon_rate >= 7 THEN '7+'
        ELSE '0'
    END AS coupon_range
FROM joined
