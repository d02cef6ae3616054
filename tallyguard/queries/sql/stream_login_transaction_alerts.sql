WITH made AS (
    SELECT DISTINCT transaction_id, customer_id, txn_ts
    FROM transaction_deliveries JOIN account_owners USING (account_id)
    WHERE transaction_id IS NOT NULL AND landed_at BETWEEN txn_ts AND txn_ts + INTERVAL 72 HOURS
)
SELECT m.*, count(*) AS failed_count
FROM made m
JOIN distinct_logins l
    ON m.customer_id = l.customer_id
    AND attempted_at >= txn_ts - INTERVAL 1 HOUR
    AND attempted_at < txn_ts
WHERE outcome = 'failed' AND received_at BETWEEN attempted_at AND attempted_at + INTERVAL 72 HOURS
GROUP BY ALL
HAVING failed_count >= 3
