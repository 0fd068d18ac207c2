-- The issue dates of held securities that are no dates.
-- uses: open_lots
SELECT DISTINCT cusip, issue_date
FROM open_lots
JOIN bond_attributes ON cusip = attribute_cusip
WHERE issue_date IS NOT NULL
    AND try_strptime(regexp_extract(issue_date, '^([0-9]{8})(\.0)?\z', 1), '%Y%m%d') IS NULL
