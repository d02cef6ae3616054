WITH windowed AS (
    SELECT
        account_id,
        transaction_id,
        time_bucket(INTERVAL 15 MINUTES, txn_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM transaction_deliveries
    WHERE account_id IS NOT NULL AND landed_at BETWEEN txn_ts AND txn_ts + INTERVAL 72 HOURS
)
SELECT
    account_id,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT transaction_id) AS txn_count
FROM windowed
GROUP BY account_id, window_start
HAVING txn_count >= 5
