WITH events AS (
    SELECT transaction_id, account_id, amount, min(landed_at) AS landed_at
    FROM transaction_deliveries
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        round(amount * 10000)::HUGEINT AS units,
        count(*) OVER earlier AS n,
        sum(units) OVER earlier AS total,
        sum(units * units) OVER earlier AS squares,
        avg(amount) OVER earlier + 2 * stddev_samp(amount) OVER earlier AS threshold,
        n * units - total AS gap
    FROM events
    WINDOW earlier AS (
        PARTITION BY account_id ORDER BY landed_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT transaction_id, account_id, amount, landed_at, n AS prior_count, threshold
FROM compared
WHERE n >= 5 AND gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total)
