-- Amounts and share of each tranche in each view.
-- uses: enriched_positions
WITH cells AS (
    SELECT
        portfolio_view,
        coalesce(tranche_rating, 'NR') AS tranche_rating,
        count(*) AS position_count,
        coalesce(sum(current_face), 0)::DECIMAL(30, 4) AS current_face,
        coalesce(sum(market_value), 0)::DECIMAL(30, 4) AS market_value,
        coalesce(sum(original_cost), 0)::DECIMAL(30, 4) AS original_cost
    FROM enriched_positions, unnest([portfolio_name, 'All Portfolios']) AS v(portfolio_view)
    GROUP BY ALL
)
SELECT
    *, market_value / nullif(sum(market_value) OVER (PARTITION BY portfolio_view), 0) AS value_share
FROM cells
