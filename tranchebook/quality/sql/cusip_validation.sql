-- Invalid identifiers with their problem, repair and row counts.
WITH counted AS (
    SELECT
        cusip,
        count(*) FILTER (origin = 1) AS holding_rows,
        count(*) FILTER (origin = 2) AS transaction_rows,
        count(*) FILTER (origin = 3) AS attribute_rows,
        translate(trim(cusip, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS cleaned,
        repeat('0', 9 - length(cleaned)) || cleaned AS restored
    FROM (
        SELECT cusip, 1 AS origin FROM bond_holdings
        UNION ALL SELECT cusip, 2 FROM bond_transactions
        UNION ALL SELECT attribute_cusip, 3 FROM bond_attributes
    )
    GROUP BY cusip
),
weighed AS (
    SELECT
        text,
        list_transform(
            range(1, 9),
            lambda i: (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', text[i]) - 1) * (2 - i % 2)
        ) AS weights
    FROM (SELECT cusip AS text FROM counted UNION SELECT restored FROM counted)
),
judged AS (
    SELECT
        text,
        CASE
            WHEN length(text) <> 9 THEN 'bad_length'
            WHEN NOT regexp_full_match(text, '[0-9A-Z]+') THEN 'bad_character'
            WHEN text[9] <> (
                (10 - list_sum(list_transform(weights, lambda w: w // 10 + w % 10)) % 10) % 10
            )::VARCHAR THEN 'bad_check_digit'
        END AS problem
    FROM weighed
)
SELECT
    cusip,
    written.problem,
    if(repair.problem IS NULL, restored, NULL) AS repaired,
    holding_rows, transaction_rows, attribute_rows
FROM counted
JOIN judged written ON written.text = cusip
JOIN judged repair ON repair.text = restored
WHERE written.problem IS NOT NULL
