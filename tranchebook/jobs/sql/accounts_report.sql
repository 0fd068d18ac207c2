-- The report of the account portfolios, whose positions carry fewer attributes.
-- uses: strategy_report
-- set: scope = profile = 'accounts'
-- set: position_attributes = manager, wal, tranche_rating
SELECT * FROM strategy_report
