-- The periods in which each security kept one rating.
-- uses: dated_ratings
WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY security_id ORDER BY as_of_date)
            - row_number() OVER (PARTITION BY security_id, rating ORDER BY as_of_date) AS run
    FROM dated_ratings
)
SELECT
    security_id,
    min(as_of_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY security_id ORDER BY valid_from) AS valid_to,
    rating,
    tranche_rating,
    count(*) AS snapshots
FROM runs
GROUP BY security_id, rating, tranche_rating, run
