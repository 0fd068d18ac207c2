-- Each portfolio's yield, found by halving the range -1 to 999, over every payment of every lot.
-- uses: open_lots
-- set: scope = true
WITH RECURSIVE lots AS (
    SELECT *, ceil((maturity_date - DATE '2026-01-30') / 365)::INTEGER AS term
    FROM open_lots
    WHERE current_face > 0 AND market_value > 0 AND coupon_rate >= 0
        AND maturity_date > DATE '2026-01-30'
),
payments AS (
    SELECT portfolio_name, due, current_face * (coupon_rate / 100 + (due = term)::INTEGER) AS amount
    FROM lots, generate_series(1, term) AS y(due)
),
search AS (
    SELECT
        portfolio_name, count(*) AS lots, sum(market_value)::DECIMAL(30, 4) AS market_value,
        -1::DOUBLE AS low, 1000::DOUBLE AS width
    FROM lots
    GROUP BY portfolio_name
    UNION ALL
    SELECT
        portfolio_name, lots, market_value,
        if(sum(amount / pow(1 + low + width / 2, due)) > market_value, low + width / 2, low),
        width / 2
    FROM search
    JOIN payments USING (portfolio_name)
    WHERE width > 1e-15
    GROUP BY portfolio_name, lots, market_value, low, width
)
SELECT portfolio_name, lots, market_value, low AS cashflow_yield FROM search WHERE width <= 1e-15
