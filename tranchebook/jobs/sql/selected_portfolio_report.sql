-- The strategy report with the totals of one portfolio name.
-- uses: strategy_report
-- set: view = 'IG'
SELECT * FROM strategy_report
