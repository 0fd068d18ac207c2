-- Maturing and callable face per portfolio and quarter.
-- uses: open_lots
-- set: scope = true
WITH events AS (
    SELECT portfolio_name, maturity_date AS due, current_face AS maturing, 0 AS callable
    FROM open_lots
    UNION ALL
    SELECT
        portfolio_name,
        (SELECT min(non_call_date) FROM bond_attributes WHERE attribute_cusip = cusip),
        0,
        current_face
    FROM open_lots
)
SELECT
    portfolio_name,
    CASE
        WHEN due IS NULL THEN 'none'
        WHEN due <= DATE '2026-01-30' THEN 'past'
        ELSE year(due) || '-Q' || quarter(due)
    END AS bucket,
    coalesce(sum(maturing), 0)::DECIMAL(30, 4) AS maturing_face,
    coalesce(sum(callable), 0)::DECIMAL(30, 4) AS callable_face
FROM events
GROUP BY ALL
