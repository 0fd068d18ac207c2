-- Market value with managers down and tranches across.
-- uses: enriched_positions
WITH valued AS (
    SELECT
        coalesce(manager, 'Unknown') AS manager,
        coalesce(tranche_rating, 'NR') AS tranche,
        coalesce(market_value, 0) AS worth
    FROM enriched_positions
)
SELECT
    manager,
    sum(if(tranche = 'AAA', worth, 0))::DECIMAL(30, 4) AS value_aaa,
    sum(if(tranche = 'AA', worth, 0))::DECIMAL(30, 4) AS value_aa,
    sum(if(tranche = 'A', worth, 0))::DECIMAL(30, 4) AS value_a,
    sum(if(tranche = 'BBB', worth, 0))::DECIMAL(30, 4) AS value_bbb,
    sum(if(tranche = 'BB', worth, 0))::DECIMAL(30, 4) AS value_bb,
    sum(if(tranche = 'B', worth, 0))::DECIMAL(30, 4) AS value_b,
    sum(if(tranche = 'CCC', worth, 0))::DECIMAL(30, 4) AS value_ccc,
    sum(if(tranche = 'NR', worth, 0))::DECIMAL(30, 4) AS value_nr,
    sum(worth)::DECIMAL(30, 4) AS value_total
FROM valued
GROUP BY manager
