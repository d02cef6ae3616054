SELECT
    transaction_id,
    account_id,
    txn_ts,
    count(*) OVER (account RANGE INTERVAL 3599 SECONDS PRECEDING) AS count_1h,
    count(*) OVER (account RANGE INTERVAL 86399 SECONDS PRECEDING) AS count_24h,
    sum(amount) OVER (account RANGE INTERVAL 86399 SECONDS PRECEDING) AS amount_24h,
    date_diff(
        'second',
        max(txn_ts) OVER (
            account RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ),
        txn_ts
    ) AS seconds_since_previous
FROM silver_transactions
WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL
WINDOW account AS (PARTITION BY account_id ORDER BY txn_ts)
