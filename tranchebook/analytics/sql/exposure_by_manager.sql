-- Exposure and rank of every listed manager in every view.
-- uses: enriched_positions, manager_list, portfolio_views
WITH cells AS (
    SELECT
        portfolio_view,
        m.manager,
        count(DISTINCT cusip) AS securities,
        coalesce(sum(current_face), 0)::DECIMAL(30, 4) AS current_face,
        coalesce(sum(market_value), 0)::DECIMAL(30, 4) AS market_value
    FROM (SELECT * FROM manager_list, portfolio_views) m
    LEFT JOIN enriched_positions p
        ON p.manager = m.manager AND portfolio_view IN ('All Portfolios', portfolio_name)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY portfolio_view ORDER BY market_value DESC) AS value_rank
FROM cells
