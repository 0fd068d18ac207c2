-- Runs of three or more neighbouring snapshots with one price.
-- uses: snapshot_periods
WITH prices AS (
    SELECT security_id, as_of_date, period_end AS next_date, max(market_price) AS price
    FROM feed_positions
    JOIN snapshot_periods ON as_of_date = period_start
    WHERE security_id IS NOT NULL AND isfinite(market_price)
    GROUP BY ALL
),
steps AS (
    SELECT
        *,
        (lag(next_date) OVER by_date = as_of_date AND lag(price) OVER by_date = price) IS NOT TRUE
            AS starts_run
    FROM prices
    WINDOW by_date AS (PARTITION BY security_id ORDER BY as_of_date)
),
runs AS (
    SELECT *, count_if(starts_run) OVER (PARTITION BY security_id ORDER BY as_of_date) AS run
    FROM steps
)
SELECT
    security_id,
    min(as_of_date) AS first_date,
    max(as_of_date) AS last_date,
    count(*) AS snapshots,
    price AS market_price,
    last_date = (SELECT max(as_of_date) FROM feed_positions) AS still_stale
FROM runs
GROUP BY security_id, run, price
HAVING snapshots >= 3
