SELECT
    transaction_id, t.customer_id, txn_ts, amount,
    count(*) AS failed_count, max(attempted_at) AS last_failed_at
FROM owned_transactions t
JOIN distinct_logins l
    ON t.customer_id = l.customer_id
    AND attempted_at >= txn_ts - INTERVAL 1 HOUR
    AND attempted_at < txn_ts
WHERE outcome = 'failed'
GROUP BY ALL
HAVING failed_count >= 3
