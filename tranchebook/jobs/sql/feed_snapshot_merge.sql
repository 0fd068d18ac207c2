-- Every slice of the position history after the landed snapshots were loaded.
-- uses: feed_position_records
WITH slices AS (
    SELECT
        as_of_date, portfolio, is_incoming,
        count(*) AS row_count,
        count(DISTINCT security_id) AS securities,
        coalesce(sum(current_face), 0)::DECIMAL(30, 4) AS current_face
    FROM (
        SELECT *, false AS is_incoming FROM feed_positions
        UNION ALL BY NAME
        SELECT *, true AS is_incoming FROM feed_position_records
    )
    GROUP BY ALL
)
SELECT
    as_of_date,
    portfolio,
    CASE
        WHEN NOT is_incoming THEN 'kept'
        WHEN count(*) OVER same_slice = 2 THEN 'replaced'
        ELSE 'added'
    END AS outcome,
    row_count, securities, current_face
FROM slices
WINDOW same_slice AS (PARTITION BY as_of_date, portfolio)
QUALIFY is_incoming = max(is_incoming) OVER same_slice
