SELECT
    'stg_accounts' AS table_name,
    (SELECT count(*) FROM raw_accounts) AS rows_read,
    count(*) AS rows_written,
    count(*) FILTER (s.opened_at IS NULL AND w.opened_at IS NOT NULL) AS unreadable_rows
FROM silver_accounts s JOIN winning_accounts w ON s.account_id IS NOT DISTINCT FROM w.account_id
UNION ALL
SELECT
    'stg_clients',
    (SELECT count(*) FROM raw_bank_details),
    count(*),
    count(*) FILTER (s.joined_bank IS NULL AND w.joined_bank IS NOT NULL)
FROM silver_clients s JOIN winning_clients w ON s.client_id IS NOT DISTINCT FROM w.client_id
UNION ALL
SELECT
    'stg_customers',
    count(*),
    count(*) FILTER (precedence = 1),
    count(*) FILTER (precedence = 1 AND unreadable)
FROM customer_deliveries
UNION ALL
SELECT
    'stg_transactions',
    count(*),
    count(*) FILTER (precedence = 1),
    count(*) FILTER (precedence = 1 AND unreadable)
FROM transaction_deliveries
