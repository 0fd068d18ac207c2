-- The current version of each feed transaction, unless that version is cancelled.
SELECT *
FROM feed_transactions
WHERE txn_num IS NOT NULL
QUALIFY is_canceled IS NOT TRUE AND row_number() OVER (
    PARTITION BY txn_num ORDER BY last_update_date_time DESC NULLS LAST, record_no DESC
) = 1
