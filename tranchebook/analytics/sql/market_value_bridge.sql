-- Each portfolio name's change in value between snapshots, split by its causes.
-- uses: snapshot_periods
WITH prices AS (
    SELECT security_id, as_of_date, max(market_price) AS price
    FROM feed_positions
    WHERE isfinite(market_price) AND market_price > 0
    GROUP BY ALL
),
faces AS (
    SELECT
        portfolio_name, period_end, period_start, security_id,
        coalesce(sum(current_face) FILTER (as_of_date = period_start), 0) AS f0,
        coalesce(sum(current_face) FILTER (as_of_date = period_end), 0) AS f1
    FROM feed_positions
    JOIN portfolios ON portfolio = portfolio_code
    JOIN snapshot_periods ON as_of_date IN (period_start, period_end)
    WHERE security_id IS NOT NULL AND period_end IS NOT NULL
    GROUP BY ALL
),
valued AS (
    SELECT
        f.*,
        (f0 <> 0 AND a.price IS NULL) OR (f1 <> 0 AND b.price IS NULL) AS unpriced,
        if(unpriced, 0, coalesce(a.price, 0)) AS p0,
        if(unpriced, 0, coalesce(b.price, 0)) AS p1
    FROM faces f
    LEFT JOIN prices a ON a.security_id = f.security_id AND a.as_of_date = period_start
    LEFT JOIN prices b ON b.security_id = f.security_id AND b.as_of_date = period_end
)
SELECT
    portfolio_name, period_end, period_start,
    sum(f0 * p0 / 100) AS opening_value,
    sum(if(f0 = 0, f1 * p1 / 100, 0)) AS entered_value,
    sum(if(f1 = 0, -f0 * p0 / 100, 0)) AS exited_value,
    sum(if(f0 <> 0 AND f1 <> 0, (f1 - f0) * p1 / 100, 0)) AS face_effect,
    sum(if(f0 <> 0 AND f1 <> 0, f0 * (p1 - p0) / 100, 0)) AS price_effect,
    sum(f1 * p1 / 100) AS closing_value,
    count(*) FILTER (unpriced) AS unpriced_securities
FROM valued
GROUP BY ALL
