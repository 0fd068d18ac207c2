-- Moves between tranches from one snapshot to the next.
-- uses: dated_ratings, snapshot_periods
SELECT
    earlier.tranche_rating AS from_tranche,
    later.tranche_rating AS to_tranche,
    count(*) AS observations,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.tranche_rating) AS probability
FROM snapshot_periods
JOIN dated_ratings earlier ON earlier.as_of_date = period_start
JOIN dated_ratings later
    ON later.as_of_date = period_end AND later.security_id = earlier.security_id
GROUP BY earlier.tranche_rating, later.tranche_rating
