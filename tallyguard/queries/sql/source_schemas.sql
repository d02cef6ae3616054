-- The columns that each source is meant to deliver.
SELECT * FROM (VALUES
    ('account', ['account_id', 'customer_id', 'account_type', 'status', 'opened_at']),
    ('bank_details', ['client_id', 'joined_bank', 'gender', 'country']),
    ('customer', ['customer_id', 'full_name', 'email', 'dob', 'risk_category', 'updated_at']),
    ('transactions', [
        'transaction_id', 'account_id', 'txn_date', 'txn_type',
        'amount', 'txn_time', 'country', 'description'
    ])
) AS schemas (src, expected)
