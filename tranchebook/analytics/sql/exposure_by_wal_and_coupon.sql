-- Average-life bands against coupon bands in each view, with every subtotal.
-- uses: enriched_positions
SELECT
    coalesce(p.portfolio_name, 'All Portfolios') AS portfolio_view,
    coalesce(p.wal_range, 'All') AS wal_range,
    coalesce(p.coupon_range, 'All') AS coupon_range,
    count(*) AS position_count,
    coalesce(sum(current_face), 0)::DECIMAL(30, 4) AS current_face,
    coalesce(sum(market_value), 0)::DECIMAL(30, 4) AS market_value
FROM enriched_positions p
GROUP BY CUBE (p.portfolio_name, p.wal_range, p.coupon_range)
HAVING count(*) > 0
