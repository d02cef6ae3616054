WITH stored AS (
    SELECT 'bronze' AS layer, src, key_value FROM delivered_keys
    UNION ALL SELECT 'silver', 'account', account_id FROM silver_accounts
    UNION ALL SELECT 'silver', 'bank_details', client_id FROM silver_clients
    UNION ALL SELECT 'silver', 'customer', customer_id FROM silver_customers
    UNION ALL SELECT 'silver', 'transactions', transaction_id FROM silver_transactions
    UNION ALL SELECT 'gold', 'transactions', transaction_id FROM gold_transactions
), tables AS (
    SELECT unnest(['bronze', 'silver']) AS layer, src FROM source_schemas
    UNION ALL SELECT 'gold', 'transactions'
)
SELECT
    t.layer,
    t.src,
    count(s.src) AS row_count,
    count(DISTINCT key_value) AS distinct_keys,
    count(s.src) - count(key_value) AS null_key_rows
FROM tables t LEFT JOIN stored s ON t.layer = s.layer AND t.src = s.src
GROUP BY t.layer, t.src
