-- Value, cost and unrealized gains and losses per account and investment type.
-- uses: open_lots
-- set: scope = profile = 'accounts'
SELECT
    portfolio_name,
    investment_type,
    count(*) AS lots,
    coalesce(sum(market_value), 0)::DECIMAL(30, 4) AS market_value,
    coalesce(sum(original_cost), 0)::DECIMAL(30, 4) AS original_cost,
    sum(greatest(difference, 0))::DECIMAL(30, 4) AS unrealized_gain,
    sum(least(difference, 0))::DECIMAL(30, 4) AS unrealized_loss,
    count(*) - count(difference) AS unvalued_lots
FROM (SELECT *, market_value - original_cost AS difference FROM open_lots)
GROUP BY ALL
