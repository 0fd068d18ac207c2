-- Each sale's gain, from pairing it with every purchase whose stretch of face it overlaps.
-- uses: complete_trades
WITH stretches AS (
    SELECT
        * REPLACE (price::VARCHAR::DECIMAL(15, 6) AS price),
        sum(quantity) OVER (
            PARTITION BY portfolio_code, cusip, tran_type ORDER BY trade_date, source_order
        ) AS high,
        high - quantity AS low
    FROM complete_trades
),
matches AS (
    SELECT
        s.source_order,
        (least(s.high, b.high) - greatest(s.low, b.low))::DECIMAL(20, 4) AS face,
        s.price - b.price AS margin
    FROM stretches s
    JOIN stretches b USING (portfolio_code, cusip)
    WHERE s.tran_type = 'SELL' AND b.tran_type = 'BUY' AND b.low < s.high AND s.low < b.high
)
SELECT
    source_order, portfolio_code, cusip, trade_date,
    coalesce(sum(face), 0)::DECIMAL(30, 4) AS matched_face,
    (quantity - matched_face)::DECIMAL(30, 4) AS unmatched_face,
    round(coalesce(sum(face * margin), 0) * 0.01, 4)::DECIMAL(30, 4) AS realized_gain
FROM stretches
LEFT JOIN matches USING (source_order)
WHERE tran_type = 'SELL'
GROUP BY source_order, portfolio_code, cusip, trade_date, quantity
