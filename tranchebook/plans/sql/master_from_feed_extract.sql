-- The security master with the attribute extract in place of the attribute file.
-- uses: attribute_extract, open_lots, classified_transactions
WITH universe AS (
    SELECT cusip FROM open_lots
    UNION SELECT cusip FROM classified_transactions
    UNION SELECT security_id FROM attribute_extract
),
chosen AS (
    SELECT
        u.cusip, security_id IS NOT NULL AS has_attributes,
        manager, issuer_name, wal, implied_dm, market_price,
        CASE
            WHEN sp_rating <> 'NR' THEN [sp_rating, 'SP']
            WHEN moody_rating <> 'NR' THEN [moody_rating, 'Moody''s']
            WHEN fitch_rating <> 'NR' THEN [fitch_rating, 'Fitch']
            WHEN kbra_rating <> 'NR' THEN [kbra_rating, 'KBRA']
            ELSE ['NR', 'NR']
        END AS choice
    FROM universe u
    LEFT JOIN attribute_extract ON u.cusip = security_id
    WHERE u.cusip IS NOT NULL
)
SELECT DISTINCT
    chosen.* EXCLUDE (choice),
    choice[1] AS nrsro_rating,
    choice[2] AS nrsro,
    coalesce(tranche_rating, 'NR') AS tranche_rating
FROM chosen
LEFT JOIN rating_scale ON rating = choice[1]
