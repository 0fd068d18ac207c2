-- Face and market value of every held security in every view.
-- uses: enriched_positions, portfolio_views
SELECT
    cusip,
    portfolio_view,
    coalesce(sum(current_face) FILTER (counts), 0)::DECIMAL(30, 4) AS current_face,
    coalesce(sum(market_value) FILTER (counts), 0)::DECIMAL(30, 4) AS market_value
FROM (
    SELECT *, portfolio_view IN ('All Portfolios', portfolio_name) AS counts
    FROM enriched_positions, portfolio_views
)
WHERE cusip IS NOT NULL
GROUP BY ALL
