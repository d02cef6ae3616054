WITH RECURSIVE kept AS (
    SELECT 0 AS pass, account_id, amount, round(amount * 10000)::HUGEINT AS units
    FROM silver_transactions
    WHERE account_id IS NOT NULL AND amount IS NOT NULL
    UNION ALL
    SELECT pass + 1, account_id, amount, units
    FROM (
        SELECT
            *,
            count(*) OVER account AS n,
            sum(units) OVER account AS total,
            sum(units * units) OVER account AS squares,
            n * units - total AS gap
        FROM kept
        WINDOW account AS (PARTITION BY account_id)
    )
    WHERE pass < 5 AND NOT (gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total))
), passes AS (
    SELECT account_id, pass, count(*) AS n, avg(amount) AS mean, stddev_samp(amount) AS deviation
    FROM kept GROUP BY account_id, pass
)
SELECT
    account_id,
    min(n) AS kept_count,
    max(n) - min(n) AS removed_count,
    (count(DISTINCT n) - 1)::INTEGER AS rounds,
    max(mean) FILTER (pass = 5) AS clipped_avg,
    max(mean + 2 * deviation) FILTER (pass = 5) AS threshold
FROM passes
GROUP BY account_id
