-- Every known security with its attributes, chosen rating, agency and tranche.
-- uses: open_lots, classified_transactions
WITH universe AS (
    SELECT cusip FROM open_lots
    UNION SELECT cusip FROM classified_transactions
    UNION SELECT attribute_cusip FROM bond_attributes
),
described AS (
    SELECT DISTINCT
        cusip,
        attribute_cusip,
        CASE WHEN attribute_cusip IS NOT NULL THEN coalesce(manager, 'Unknown') END AS manager,
        issuer_name,
        list_transform(
            [sp_rating, moody_rating, fitch_rating, kbra_rating, dbrs_rating],
            lambda r: coalesce(
                if($trim_ratings, regexp_replace(r, '^[\s\pZ]+|[\s\pZ]+\z', '', 'g'), r), 'NR'
            )
        ) AS ratings,
        wal,
        if(isnan(implied_dm), NULL, implied_dm) AS implied_dm,
        vintage,
        collateral_type,
        if(isnan(market_price), NULL, market_price) AS market_price,
        if(isnan(par_sub), NULL, par_sub) AS par_sub,
        issue_date, next_payment_date, non_call_date
    FROM universe
    LEFT JOIN bond_attributes ON cusip = attribute_cusip
    WHERE cusip IS NOT NULL
),
chosen AS (
    SELECT *, list_position(list_transform(ratings, lambda r: r <> 'NR'), true) AS place
    FROM described
)
SELECT
    cusip, attribute_cusip, manager, issuer_name,
    ratings[1] AS sp_rating,
    ratings[2] AS moody_rating,
    ratings[3] AS fitch_rating,
    ratings[4] AS kbra_rating,
    ratings[5] AS dbrs_rating,
    wal, implied_dm, vintage, collateral_type, market_price, par_sub,
    issue_date, next_payment_date, non_call_date,
    coalesce(ratings[place], 'NR') AS nrsro_rating,
    coalesce(['SP', 'Moody''s', 'Fitch', 'KBRA', 'DBRS'][place], 'NR') AS nrsro,
    coalesce(tranche_rating, 'NR') AS tranche_rating
FROM chosen
LEFT JOIN rating_scale ON rating = coalesce(ratings[place], 'NR')
