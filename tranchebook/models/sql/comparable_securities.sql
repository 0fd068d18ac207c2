-- Each candidate's five closest peers, from the distances between all of them.
-- uses: security_master, number_texts
WITH candidates AS (
    SELECT
        cusip, tranche_rating, collateral_type,
        n.number AS x, implied_dm / 100 AS y, par_sub / 10 AS z
    FROM (SELECT * FROM security_master QUALIFY count(*) OVER (PARTITION BY cusip) = 1)
    JOIN number_texts n ON n.text = wal
    WHERE isfinite(implied_dm) AND isfinite(par_sub)
),
pairs AS (
    SELECT
        a.cusip,
        b.cusip AS peer_cusip,
        sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))
            AS distance
    FROM candidates a
    JOIN candidates b USING (tranche_rating, collateral_type)
    WHERE a.cusip <> b.cusip
)
SELECT
    cusip,
    row_number() OVER (PARTITION BY cusip ORDER BY distance, peer_cusip)::INTEGER AS peer_rank,
    peer_cusip,
    distance
FROM pairs
QUALIFY peer_rank <= 5
