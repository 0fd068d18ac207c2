-- Securities that are held or traded but have no attribute row.
-- uses: open_lots, classified_transactions
-- set: scope = true
SELECT
    cusip,
    min(security_description) AS security_description,
    count(*) - count(source_order) AS lots,
    count(source_order) AS transaction_count,
    coalesce(sum(market_value), 0)::DECIMAL(30, 4) AS market_value
FROM (SELECT * FROM open_lots UNION ALL BY NAME SELECT * FROM classified_transactions)
ANTI JOIN bond_attributes ON cusip = attribute_cusip
WHERE cusip IS NOT NULL
GROUP BY cusip
