WITH compared AS (
    SELECT
        transaction_id, account_id, txn_date, amount,
        round(amount * 10000)::HUGEINT AS units,
        count(units) OVER earlier AS n,
        sum(units) OVER earlier AS total,
        sum(units * units) OVER earlier AS squares,
        avg(amount) OVER earlier AS prior_avg,
        prior_avg + 2 * stddev_samp(amount) OVER earlier AS threshold,
        n * units - total AS gap
    FROM silver_transactions
    WHERE account_id IS NOT NULL AND txn_date IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY account_id ORDER BY txn_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    transaction_id, account_id, txn_date, amount, n AS prior_count, prior_avg, threshold,
    if(gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total), 1, 0)
        AS is_high_value
FROM compared
