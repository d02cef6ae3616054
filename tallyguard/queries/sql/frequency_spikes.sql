WITH days AS (
    SELECT customer_id, txn_date, count(*) AS day_count
    FROM gold_fact
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY customer_id, txn_date
), compared AS (
    SELECT
        *,
        count(*) OVER earlier AS n,
        sum(day_count) OVER earlier AS total,
        sum(day_count * day_count) OVER earlier AS squares,
        avg(day_count) OVER earlier AS prior_avg,
        prior_avg + 2 * stddev_samp(day_count) OVER earlier AS threshold,
        n * day_count - total AS gap
    FROM days
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY txn_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT customer_id, txn_date, day_count, n AS prior_days, prior_avg, threshold
FROM compared
WHERE n >= 5 AND gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total)
