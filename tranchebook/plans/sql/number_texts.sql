-- The coupon and average-life texts that spell a number, with that number.
SELECT text, CAST(trim(text) AS DOUBLE) AS number
FROM (SELECT coupon_rate AS text FROM bond_holdings UNION SELECT wal FROM bond_attributes)
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
