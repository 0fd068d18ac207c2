-- Holdings whose opening face plus activity is not their closing face.
-- uses: snapshot_periods
WITH parts AS (
    SELECT
        portfolio AS portfolio_code, security_id AS cusip, period_end, period_start,
        if(as_of_date = period_start, current_face, 0) AS opening,
        if(as_of_date = period_end, current_face, 0) AS closing
    FROM feed_positions
    JOIN snapshot_periods ON as_of_date BETWEEN period_start AND period_end
    UNION ALL BY NAME
    SELECT
        portfolio_code, cusip, period_end, period_start,
        if(tran_type = 'SELL', -quantity, quantity) AS activity
    FROM bond_transactions
    JOIN snapshot_periods ON trade_date > period_start AND trade_date <= period_end
)
SELECT
    portfolio_code, cusip, period_end, period_start,
    coalesce(sum(opening), 0)::DECIMAL(30, 4) AS opening_face,
    coalesce(sum(activity), 0)::DECIMAL(30, 4) AS net_activity,
    coalesce(sum(closing), 0)::DECIMAL(30, 4) AS closing_face,
    (closing_face - opening_face - net_activity)::DECIMAL(30, 4) AS break_face
FROM parts
WHERE portfolio_code IS NOT NULL AND cusip IN (SELECT security_id FROM feed_positions)
GROUP BY portfolio_code, cusip, period_end, period_start
HAVING break_face <> 0
