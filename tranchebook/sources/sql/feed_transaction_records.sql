-- The typed records of the transactions feed.
-- uses: feed_objects
SELECT
    response_id,
    record_pos,
    request_date,
    TRY_CAST(record ->> 'txnNum' AS BIGINT) AS txn_num,
    try_strptime(record ->> 'lastUpdateDateTime', '%Y-%m-%dT%H:%M:%SZ')
        AT TIME ZONE 'UTC' AS last_update_date_time,
    TRY_CAST(record ->> 'isCanceled' AS BOOLEAN) AS is_canceled,
    TRY_CAST(record ->> 'isSettled' AS BOOLEAN) AS is_settled,
    record ->> 'profitCenterCode' AS profit_center_code,
    record ->> 'transactionType' AS transaction_type,
    record ->> 'securityId' AS security_id,
    record ->> 'securityDesc' AS security_desc,
    TRY_CAST(left(record ->> 'tradeDate', 10) AS DATE) AS trade_date,
    TRY_CAST(left(record ->> 'settleDate', 10) AS DATE) AS settle_date,
    TRY_CAST(left(record ->> 'maturityDate', 10) AS DATE) AS maturity_date,
    TRY_CAST(record ->> 'quantity' AS DECIMAL(20, 4)) AS quantity,
    TRY_CAST(record ->> 'tradePrice' AS DOUBLE) AS trade_price,
    TRY_CAST(record ->> 'costProceeds' AS DECIMAL(20, 4)) AS cost_proceeds,
    TRY_CAST(record ->> 'couponRate' AS DOUBLE) AS coupon_rate,
    record ->> 'brokerAbbr' AS broker_abbr
FROM feed_objects
WHERE endpoint = 'basisTransactions'
