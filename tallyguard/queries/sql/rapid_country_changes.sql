SELECT
    transaction_id,
    customer_id,
    txn_ts,
    country,
    lag(transaction_id) OVER customer AS previous_transaction_id,
    lag(country) OVER customer AS previous_country,
    date_diff('second', lag(txn_ts) OVER customer, txn_ts) AS gap_seconds
FROM owned_transactions
WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL AND country <> ''
WINDOW customer AS (PARTITION BY customer_id ORDER BY txn_ts, transaction_id NULLS FIRST)
QUALIFY country <> previous_country AND gap_seconds <= 3600
