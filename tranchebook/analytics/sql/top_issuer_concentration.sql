-- The ten largest issuers of every portfolio.
-- uses: open_lots
-- set: scope = true
WITH issuers AS (
    SELECT
        portfolio_name,
        issuer_name,
        count(DISTINCT cusip) AS securities,
        sum(l.market_value)::DECIMAL(30, 4) AS market_value,
        sum(sum(l.market_value)) OVER (PARTITION BY portfolio_name) AS whole
    FROM open_lots l
    WHERE l.market_value > 0
    GROUP BY portfolio_name, issuer_name
)
SELECT
    portfolio_name,
    (row_number() OVER largest)::INTEGER AS issuer_rank,
    issuer_name, securities, market_value,
    market_value / whole AS value_share,
    sum(market_value) OVER largest / whole AS cumulative_share
FROM issuers
WHERE issuer_name IS NOT NULL
WINDOW largest AS (PARTITION BY portfolio_name ORDER BY market_value DESC, issuer_name)
QUALIFY issuer_rank <= 10
