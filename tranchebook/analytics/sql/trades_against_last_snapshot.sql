-- Each trade with the last market price before its trade date.
WITH prices AS (
    SELECT security_id, as_of_date, max(market_price) AS snapshot_price
    FROM feed_positions
    WHERE isfinite(market_price) AND market_price > 0
    GROUP BY ALL
)
SELECT
    source_order, cusip, tran_type AS side, trade_date,
    if(isnan(t.price), NULL, t.price) AS price,
    as_of_date AS snapshot_date,
    snapshot_price,
    if(isnan(t.price), NULL, t.price) / snapshot_price AS price_ratio
FROM bond_transactions t
LEFT JOIN prices ON security_id = cusip AND as_of_date < trade_date
WHERE tran_type IN ('BUY', 'SELL')
QUALIFY row_number() OVER (PARTITION BY source_order ORDER BY as_of_date DESC) = 1
