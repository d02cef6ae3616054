SELECT
    transaction_id, account_id, txn_date, amount, txn_type,
    account_type, status, customer_id, dob, risk_category
FROM owned_transactions
