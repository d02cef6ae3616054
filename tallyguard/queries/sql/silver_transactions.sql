SELECT
    transaction_id, account_id, txn_date, txn_ts, txn_type, amount, country, description, landed_at
FROM transaction_deliveries
WHERE precedence = 1
