-- The twenty securities with the most bookings in every portfolio.
-- uses: classified_transactions
-- set: scope = true
SELECT
    portfolio_name,
    row_number() OVER (PARTITION BY portfolio_name ORDER BY count(*) DESC, cusip)::INTEGER
        AS busy_rank,
    cusip,
    count(*) AS approx_count
FROM classified_transactions
WHERE cusip IS NOT NULL
GROUP BY portfolio_name, cusip
QUALIFY busy_rank <= 20
