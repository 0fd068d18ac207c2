-- Each portfolio by collateral type and vintage, with each group's share of its parent.
-- uses: enriched_positions
WITH levels AS (
    SELECT
        (3 - bit_count(grouping(portfolio_name, collateral_type, vintage)))::INTEGER AS depth,
        portfolio_name, collateral_type, vintage,
        count(DISTINCT cusip) AS securities,
        coalesce(sum(current_face), 0)::DECIMAL(30, 4) AS current_face,
        coalesce(sum(market_value), 0)::DECIMAL(30, 4) AS market_value
    FROM enriched_positions
    GROUP BY ROLLUP (portfolio_name, collateral_type, vintage)
)
SELECT child.*, child.market_value / nullif(parent.market_value, 0) AS parent_share
FROM levels child
JOIN levels parent
    ON parent.depth = child.depth - 1
    AND (parent.depth < 1 OR parent.portfolio_name = child.portfolio_name)
    AND (parent.depth < 2 OR parent.collateral_type IS NOT DISTINCT FROM child.collateral_type)
