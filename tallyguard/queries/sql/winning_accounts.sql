-- The delivery of each account that counts, still as text.
SELECT * FROM raw_accounts
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY landed_at DESC, customer_id DESC, account_type DESC, status DESC, opened_at DESC
) = 1
