-- All trade prices per tranche and side, in which estimated quantiles can be looked up.
-- uses: classified_transactions, security_master
SELECT tranche_rating, type AS side, list(price ORDER BY price) AS prices
FROM classified_transactions
JOIN (SELECT DISTINCT cusip, tranche_rating FROM security_master) USING (cusip)
WHERE type IN ('BUY', 'SELL') AND isfinite(price)
GROUP BY ALL
