-- Each view's total and six breakdowns, with weighted averages and shares.
-- uses: enriched_positions
WITH memberships AS (
    SELECT
        *,
        if(market_value > 0, market_value, NULL) AS weight,
        unnest([
            'total', 'tranche_rating', 'wal_range', 'coupon_range',
            'vintage', 'collateral_type', 'manager'
        ]) AS dimension,
        unnest([
            'All', coalesce(tranche_rating, 'NR'), wal_range, coupon_range,
            vintage, collateral_type, manager
        ]) AS member_of
    FROM enriched_positions
),
lines AS (
    SELECT
        portfolio_view,
        dimension,
        coalesce(member_of, 'Unknown') AS bucket,
        count(*) AS position_count,
        coalesce(sum(current_face), 0)::DECIMAL(30, 4) AS current_face,
        coalesce(sum(market_value), 0)::DECIMAL(30, 4) AS market_value,
        coalesce(sum(original_cost), 0)::DECIMAL(30, 4) AS original_cost,
        weighted_avg(if(isfinite(coupon_rate), coupon_rate, NULL), weight) AS avg_coupon,
        weighted_avg(if(isfinite(yield_rate), yield_rate, NULL), weight) AS avg_yield,
        weighted_avg(if(isfinite(spread), spread, NULL), weight) AS avg_spread,
        weighted_avg(if(isfinite(wal), wal, NULL), weight) AS avg_wal,
        weighted_avg(if(isfinite(implied_dm), implied_dm, NULL), weight) AS avg_dm
    FROM memberships, unnest([portfolio_name, 'All Portfolios']) AS v(portfolio_view)
    GROUP BY portfolio_view, dimension, bucket
)
SELECT *, market_value / nullif(sum(market_value) OVER whole, 0) AS value_share
FROM lines
WINDOW whole AS (PARTITION BY portfolio_view, dimension)
