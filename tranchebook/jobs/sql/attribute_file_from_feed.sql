-- The attribute extract as it reads back from a delivered file, in which null tokens are null.
-- uses: attribute_extract
-- set: texts = COLUMNS('^(cusip|desk|remark|security_id|manager|issue_date|issuer_name)|_rating')
WITH delivered AS (
    SELECT
        CASE
            WHEN $texts NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ) THEN $texts
        END AS "\0",
        wal, next_payment_date, non_call_date, par_sub, implied_dm, market_price
    FROM attribute_extract
)
SELECT
    cusip, desk, remark, security_id, wal, next_payment_date, non_call_date, par_sub, implied_dm,
    market_price, manager, issue_date, sp_rating, moody_rating, fitch_rating, kbra_rating,
    issuer_name, security_id AS attribute_cusip, NULL::VARCHAR AS dbrs_rating,
    NULL::VARCHAR AS vintage, NULL::VARCHAR AS collateral_type
FROM delivered
