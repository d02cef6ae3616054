WITH compared AS (
    SELECT
        transaction_id, account_id, amount,
        round(amount * 10000)::HUGEINT AS units,
        count(*) OVER others AS n,
        sum(units) OVER others AS total,
        sum(units * units) OVER others AS squares,
        avg(amount) OVER others AS other_avg,
        other_avg + 2 * stddev_samp(amount) OVER others AS threshold,
        n * units - total AS gap
    FROM silver_transactions
    WHERE account_id IS NOT NULL AND amount IS NOT NULL
    WINDOW others AS (
        PARTITION BY account_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT transaction_id, account_id, amount, n AS other_count, other_avg, threshold
FROM compared
WHERE n >= 2 AND gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total)
