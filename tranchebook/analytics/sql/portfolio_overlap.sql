-- What each pair of portfolios has in common.
-- uses: open_lots
-- set: scope = true
WITH stakes AS (
    SELECT
        portfolio_name, cusip,
        sum(market_value) AS stake,
        count(*) OVER (PARTITION BY portfolio_name) AS held
    FROM open_lots
    WHERE cusip IS NOT NULL AND market_value > 0
    GROUP BY portfolio_name, cusip
)
SELECT
    a.portfolio_name AS name_a,
    b.portfolio_name AS name_b,
    count(*) AS shared_securities,
    sum(least(a.stake, b.stake))::DECIMAL(30, 4) AS shared_value,
    count(*) / (a.held + b.held - count(*)) AS overlap_ratio
FROM stakes a
JOIN stakes b ON a.cusip = b.cusip AND a.portfolio_name < b.portfolio_name
GROUP BY name_a, name_b, a.held, b.held
