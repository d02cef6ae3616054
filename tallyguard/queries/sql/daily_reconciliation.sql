WITH layers AS (
    SELECT 'bronze' AS layer, txn_date, amount, NULL AS customer_id FROM transaction_deliveries
    UNION ALL SELECT 'silver', txn_date, amount, NULL FROM silver_transactions
    UNION ALL SELECT 'gold', txn_date, amount, customer_id FROM gold_transactions
)
SELECT
    txn_date,
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'gold') AS gold_rows,
    coalesce(fsum(amount) FILTER (layer = 'bronze'), 0) AS bronze_amount,
    coalesce(fsum(amount) FILTER (layer = 'silver'), 0) AS silver_amount,
    coalesce(fsum(amount) FILTER (layer = 'gold'), 0) AS gold_amount,
    count(*) FILTER (layer = 'gold' AND customer_id IS NULL) AS rows_without_customer
FROM layers
GROUP BY txn_date
