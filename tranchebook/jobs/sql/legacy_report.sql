-- The strategy report with trimmed ratings, only true paydowns and calls, and sales by identifier.
-- uses: strategy_report
-- set: trim_ratings = true
-- set: paydown_types = 'Paydown', 'Call'
-- set: sales_by_description = false
SELECT * FROM strategy_report
