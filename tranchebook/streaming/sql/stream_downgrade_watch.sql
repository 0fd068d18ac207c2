-- The dates on which a security's worst tranche is worse than on its previous rated date.
-- uses: rated_tranches
WITH worst AS (
    SELECT
        security_id,
        as_of_date,
        max(step) AS worst_step,
        arg_max(tranche_rating, step) AS tranche,
        coalesce(sum(current_face), 0)::DECIMAL(30, 4) AS current_face
    FROM feed_positions
    JOIN rated_tranches ON rating = list_filter([sp, moody, fitch, kbra], lambda r: r <> 'NR')[1]
    WHERE security_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    security_id,
    as_of_date,
    lag(as_of_date) OVER by_date AS previous_date,
    lag(tranche) OVER by_date AS from_tranche,
    tranche AS to_tranche,
    current_face,
    from_tranche IN ('AAA', 'AA', 'A', 'BBB') AND to_tranche IN ('BB', 'B', 'CCC')
        AS left_investment_grade
FROM worst
WINDOW by_date AS (PARTITION BY security_id ORDER BY as_of_date)
QUALIFY worst_step > lag(worst_step) OVER by_date
