-- Names at most one edit apart, from comparing all names of nearly equal length.
WITH names AS (
    SELECT 'manager' AS name_kind, manager AS written FROM bond_attributes
    UNION SELECT 'issuer', issuer_name FROM bond_attributes
    UNION SELECT 'issuer', issuer_name FROM bond_holdings
),
forms AS (
    SELECT
        *,
        translate(
            regexp_replace(written, '[ ,.]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS plain
    FROM names
    WHERE plain <> ''
),
-- levenshtein counts bytes, and a character has up to four, so it only narrows the search.
near AS (
    SELECT a.name_kind, a.written AS name_a, b.written AS name_b, a.plain AS x, b.plain AS y
    FROM forms a
    JOIN forms b ON a.name_kind = b.name_kind AND a.written < b.written
    WHERE abs(length(a.plain) - length(b.plain)) <= 1 AND levenshtein(a.plain, b.plain) <= 4
)
SELECT DISTINCT name_kind, name_a, name_b, (x <> y)::INTEGER AS edits
FROM near, generate_series(1, greatest(length(x), length(y))) AS p(i)
WHERE left(x, i - 1) = left(y, i - 1)
    AND (substr(x, i + 1) IN (substr(y, i + 1), substr(y, i)) OR substr(x, i) = substr(y, i + 1))
