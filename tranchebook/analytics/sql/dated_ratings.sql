-- Each security's most frequent rating per snapshot date, and its tranche.
WITH votes AS (
    SELECT
        security_id,
        as_of_date,
        coalesce(list_filter([sp, moody, fitch, kbra], lambda r: r <> 'NR')[1], 'NR') AS rating,
        count(*) AS votes
    FROM feed_positions
    WHERE security_id IS NOT NULL
    GROUP BY ALL
)
SELECT security_id, as_of_date, rating, coalesce(tranche_rating, 'NR') AS tranche_rating
FROM votes
LEFT JOIN rating_scale USING (rating)
QUALIFY row_number() OVER (PARTITION BY security_id, as_of_date ORDER BY votes DESC, rating) = 1
