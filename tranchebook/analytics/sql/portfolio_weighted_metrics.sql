-- Value-weighted averages per view and tranche.
-- uses: enriched_positions
SELECT
    portfolio_view,
    tranche AS tranche_rating,
    sum(p.market_value)::DECIMAL(30, 4) AS market_value,
    weighted_avg(if(isfinite(coupon_rate), coupon_rate, NULL), p.market_value) AS avg_coupon,
    weighted_avg(if(isfinite(yield_rate), yield_rate, NULL), p.market_value) AS avg_yield,
    weighted_avg(if(isfinite(spread), spread, NULL), p.market_value) AS avg_spread,
    weighted_avg(if(isfinite(wal), wal, NULL), p.market_value) AS avg_wal,
    weighted_avg(if(isfinite(implied_dm), implied_dm, NULL), p.market_value) AS avg_dm
FROM enriched_positions p,
    unnest([portfolio_name, 'All Portfolios']) AS v(portfolio_view),
    unnest([coalesce(p.tranche_rating, 'NR'), 'All']) AS t(tranche)
WHERE p.market_value > 0
GROUP BY portfolio_view, tranche
