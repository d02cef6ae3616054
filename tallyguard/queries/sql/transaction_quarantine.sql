SELECT
    transaction_id, account_id, date_text AS txn_date, amount_text AS amount, landed_at,
    concat_ws(
        ',',
        CASE WHEN coalesce(trim(transaction_id, ' '), '') = '' THEN 'no_transaction_id' END,
        CASE WHEN coalesce(trim(account_id, ' '), '') = '' THEN 'no_account_id' END,
        CASE WHEN d.txn_date IS NULL THEN 'bad_date' END,
        CASE WHEN d.amount IS NULL THEN 'bad_amount' END
    ) AS reasons
FROM transaction_deliveries d
WHERE reasons <> ''
