SELECT
    transaction_id, account_id, txn_date, amount, txn_type,
    account_type, status, customer_id, dob, risk_category, landed_at
FROM transaction_deliveries LEFT JOIN account_owners USING (account_id)
