-- The typed records of the positions feed.
-- uses: feed_objects
SELECT
    response_id,
    record_pos,
    request_date AS as_of_date,
    record ->> 'portfolio' AS portfolio,
    record ->> 'securityId' AS security_id,
    TRY_CAST(record ->> 'currentFace' AS DECIMAL(20, 4)) AS current_face,
    TRY_CAST(record ->> 'wal' AS DOUBLE) AS wal,
    TRY_CAST(left(record ->> 'nextPaymentDate', 10) AS DATE) AS next_payment_date,
    TRY_CAST(left(record ->> 'nextCallDate', 10) AS DATE) AS next_call_date,
    TRY_CAST(record ->> 'dm' AS DOUBLE) AS dm,
    TRY_CAST(record ->> 'marketPrice' AS DOUBLE) AS market_price,
    record ->> 'portfolioManager' AS portfolio_manager,
    record ->> 'issueDate' AS issue_date,
    record ->> 'sp' AS sp,
    record ->> 'moody' AS moody,
    record ->> 'fitch' AS fitch,
    record ->> 'kbra' AS kbra,
    record ->> 'issuerName' AS issuer_name
FROM feed_objects
WHERE endpoint = 'positions'
