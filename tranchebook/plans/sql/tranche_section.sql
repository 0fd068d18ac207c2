-- The holdings section of tranche BBB.
-- uses: holdings_report
SELECT * EXCLUDE (tranche_rating) FROM holdings_report WHERE tranche_rating = 'BBB'
