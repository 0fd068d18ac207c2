-- Each security's issuer family, from the full closure of "shares a name with".
WITH RECURSIVE namings AS (
    SELECT
        cusip,
        translate(
            regexp_replace(issuer_name, '[ ,.]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS plain
    FROM (
        SELECT cusip, issuer_name FROM bond_holdings
        UNION SELECT attribute_cusip, issuer_name FROM bond_attributes
    )
    WHERE cusip IS NOT NULL
),
ties AS (
    SELECT DISTINCT a.cusip AS one, b.cusip AS other
    FROM namings a
    JOIN namings b ON a.plain = b.plain AND a.plain <> ''
),
related (cusip, kin) AS (
    SELECT DISTINCT cusip, cusip FROM namings
    UNION
    SELECT cusip, other FROM related JOIN ties ON kin = one
),
worths AS (SELECT cusip AS kin, sum(market_value) AS worth FROM bond_holdings GROUP BY cusip)
SELECT
    cusip,
    min(kin) AS group_cusip,
    count(*) AS group_size,
    coalesce(sum(worth), 0)::DECIMAL(30, 4) AS group_market_value
FROM related
LEFT JOIN worths USING (kin)
GROUP BY cusip
