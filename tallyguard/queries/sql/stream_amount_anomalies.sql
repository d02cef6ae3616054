WITH profiles AS (
    SELECT
        account_id, avg(amount) + 2 * stddev_samp(amount) AS threshold,
        count(units) AS n, sum(units) AS total, sum(units * units) AS squares
    FROM early_transactions
    GROUP BY account_id
), compared AS (
    SELECT *, n * round(amount * 10000)::HUGEINT - total AS gap
    FROM transaction_deliveries JOIN profiles USING (account_id)
    WHERE landed_at >= '2024-03-01' AND transaction_id IS NOT NULL
)
SELECT DISTINCT transaction_id, account_id, amount, threshold
FROM compared
WHERE gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total)
