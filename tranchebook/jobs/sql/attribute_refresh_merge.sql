-- The attribute rows after a refresh from each security's last record of the report date.
-- uses: feed_position_records
WITH fresh AS (
    SELECT *
    FROM feed_position_records
    WHERE as_of_date = DATE '2026-01-30' AND security_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY security_id ORDER BY response_id DESC, record_pos DESC
    ) = 1
),
stored AS (SELECT *, true AS is_stored FROM bond_attributes)
SELECT
    coalesce(attribute_cusip, security_id) AS attribute_cusip,
    if(is_stored, manager, portfolio_manager) AS manager,
    if(is_stored, s.issuer_name, f.issuer_name) AS issuer_name,
    coalesce(sp, sp_rating) AS sp_rating,
    coalesce(moody, moody_rating) AS moody_rating,
    coalesce(fitch, fitch_rating) AS fitch_rating,
    coalesce(kbra, kbra_rating) AS kbra_rating,
    dbrs_rating,
    coalesce(dm, if(isnan(implied_dm), NULL, implied_dm)) AS implied_dm,
    coalesce(f.market_price, if(isnan(s.market_price), NULL, s.market_price)) AS market_price,
    vintage,
    collateral_type,
    if(isnan(par_sub), NULL, par_sub) AS par_sub,
    CASE
        WHEN security_id IS NULL THEN 'kept'
        WHEN is_stored THEN 'matched'
        ELSE 'inserted'
    END AS outcome
FROM stored s
FULL JOIN fresh f ON attribute_cusip = security_id
