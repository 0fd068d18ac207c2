-- Each request with the feed's descriptions of its security on the report date.
-- uses: feed_position_records
WITH described AS (
    SELECT DISTINCT * EXCLUDE (response_id, record_pos, portfolio, current_face), 0.0 AS par_sub
    FROM feed_position_records
    WHERE as_of_date = DATE '2026-01-30'
)
SELECT
    cusip, desk, remark, security_id, wal, next_payment_date, next_call_date AS non_call_date,
    par_sub::DOUBLE AS par_sub, dm AS implied_dm, market_price,
    upper(replace(coalesce(portfolio_manager, 'Unknown'), 'ß', 'SS')) AS manager,
    issue_date,
    coalesce(sp, 'NR') AS sp_rating,
    coalesce(moody, 'NR') AS moody_rating,
    coalesce(fitch, 'NR') AS fitch_rating,
    coalesce(kbra, 'NR') AS kbra_rating,
    issuer_name
FROM security_requests
LEFT JOIN described ON cusip IS NOT DISTINCT FROM security_id
