-- Securities with more than one distinct attribute row, and the columns that differ.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(manager, 'Unknown') AS manager,
        coalesce(sp_rating, 'NR') AS sp_rating,
        coalesce(moody_rating, 'NR') AS moody_rating,
        coalesce(fitch_rating, 'NR') AS fitch_rating,
        coalesce(kbra_rating, 'NR') AS kbra_rating,
        coalesce(dbrs_rating, 'NR') AS dbrs_rating,
        if(isnan(implied_dm), NULL, implied_dm) AS implied_dm,
        if(isnan(market_price), NULL, market_price) AS market_price,
        if(isnan(par_sub), NULL, par_sub) AS par_sub
    )
    FROM bond_attributes
    WHERE attribute_cusip IS NOT NULL
),
variety AS (
    SELECT attribute_cusip, count(DISTINCT [COLUMNS(* EXCLUDE (attribute_cusip))])
    FROM filled
    GROUP BY attribute_cusip
),
differing AS (
    SELECT attribute_cusip, string_agg(field, ', ' ORDER BY field) AS differing_columns
    FROM (UNPIVOT variety ON COLUMNS(* EXCLUDE (attribute_cusip)) INTO NAME field VALUE kinds)
    WHERE kinds > 1
    GROUP BY attribute_cusip
)
SELECT
    attribute_cusip AS cusip,
    count(*) AS row_count,
    count(DISTINCT filled) AS version_count,
    differing_columns
FROM filled
JOIN differing USING (attribute_cusip)
GROUP BY ALL
