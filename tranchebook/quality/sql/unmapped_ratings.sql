-- Rating texts that the scale lacks.
WITH listed AS (
    SELECT
        attribute_cusip,
        [sp_rating, moody_rating, fitch_rating, kbra_rating, dbrs_rating] AS ratings,
        list_position(list_transform(ratings, lambda r: r <> 'NR'), true) AS chosen
    FROM bond_attributes
    WHERE attribute_cusip IS NOT NULL
)
SELECT
    ['SP', 'Moody''s', 'Fitch', 'KBRA', 'DBRS'][place] AS agency,
    text AS rating,
    count(DISTINCT attribute_cusip) AS securities,
    count(DISTINCT attribute_cusip) FILTER (place = chosen) AS deciding_securities,
    trimmed.tranche_rating AS tranche_if_trimmed
FROM (SELECT * FROM listed, unnest(ratings) WITH ORDINALITY AS r(text, place))
LEFT JOIN rating_scale trimmed
    ON trimmed.rating = regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+\z', '', 'g')
WHERE text NOT IN (SELECT rating FROM rating_scale)
GROUP BY ALL
