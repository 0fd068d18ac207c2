-- Securities whose ratings fall in more than one tranche.
-- uses: rated_tranches
SELECT
    attribute_cusip AS cusip,
    arg_min(tranche_rating, step) AS best_tranche,
    arg_max(tranche_rating, step) AS worst_tranche,
    max(step) - min(step) AS tranche_gap,
    count(DISTINCT agency)::INTEGER AS agencies
FROM bond_attributes
UNPIVOT (rating FOR agency IN (sp_rating, moody_rating, fitch_rating, kbra_rating, dbrs_rating))
JOIN rated_tranches USING (rating)
WHERE attribute_cusip IS NOT NULL
GROUP BY attribute_cusip
HAVING tranche_gap > 0
