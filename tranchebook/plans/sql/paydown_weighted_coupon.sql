-- The quantity-weighted coupon of each paydown line.
-- uses: classified_transactions
SELECT
    type, cusip, security_description,
    coalesce(sum(quantity) FILTER (isfinite(coupon_rate)), 0)::DECIMAL(30, 4) AS weighed_quantity,
    sum(coupon_rate * quantity) FILTER (isfinite(coupon_rate))
        / nullif(weighed_quantity, 0) AS weighted_coupon
FROM classified_transactions
WHERE type NOT IN ('BUY', 'SELL') AND cusip IS NOT NULL AND security_description IS NOT NULL
GROUP BY type, cusip, security_description
