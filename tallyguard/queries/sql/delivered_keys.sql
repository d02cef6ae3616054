-- Every delivery of every source: its key, and its other text as one value.
SELECT
    'account' AS src, account_id AS key_value,
    [customer_id, account_type, status, opened_at] AS version, landed_at
FROM raw_accounts
UNION ALL
SELECT 'bank_details', client_id, [joined_bank, gender, country], landed_at FROM raw_bank_details
UNION ALL
SELECT 'customer', customer_id, [full_name, email, dob, risk_category, updated_at], landed_at
FROM raw_customers
UNION ALL
SELECT
    'transactions', transaction_id,
    [account_id, txn_date, txn_type, amount, txn_time, country, description], landed_at
FROM raw_transactions
