-- Monthly face amounts per portfolio, without gaps, and their running net.
-- uses: classified_transactions
-- set: scope = true
WITH dated AS (
    SELECT *, date_trunc('month', trade_date)::DATE AS month_start
    FROM classified_transactions
    WHERE trade_date IS NOT NULL
),
months AS (
    SELECT
        portfolio_name,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM dated
    GROUP BY portfolio_name
),
faces AS (
    SELECT
        portfolio_name,
        month_start,
        coalesce(sum(quantity) FILTER (type = 'BUY'), 0)::DECIMAL(30, 4) AS purchase_face,
        coalesce(sum(quantity) FILTER (type = 'SELL'), 0)::DECIMAL(30, 4) AS sale_face,
        coalesce(-sum(quantity) FILTER (type = 'Paydown'), 0)::DECIMAL(30, 4) AS paydown_face,
        coalesce(-sum(quantity) FILTER (type = 'Call'), 0)::DECIMAL(30, 4) AS call_face
    FROM months
    LEFT JOIN dated USING (portfolio_name, month_start)
    GROUP BY ALL
)
SELECT
    *,
    (purchase_face - sale_face - paydown_face - call_face)::DECIMAL(30, 4) AS net_face,
    (sum(net_face) OVER so_far)::DECIMAL(30, 4) AS running_net_face
FROM faces
WINDOW so_far AS (PARTITION BY portfolio_name ORDER BY month_start)
