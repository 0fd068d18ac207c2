-- The rating symbols of the seven rated tranches, with each tranche's step from the best.
SELECT
    rating,
    tranche_rating,
    list_position(['AAA', 'AA', 'A', 'BBB', 'BB', 'B', 'CCC'], tranche_rating) AS step
FROM rating_scale
WHERE tranche_rating <> 'NR'
