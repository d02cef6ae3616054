WITH profiles AS (
    SELECT
        account_id, avg(amount) + 2 * stddev_samp(amount) AS threshold,
        count(units) AS n, sum(units) AS total, sum(units * units) AS squares
    FROM owned_transactions
    GROUP BY account_id
), landed AS (
    SELECT
        transaction_id,
        account_id,
        regexp_extract(
            replace(amount, ',', ''), '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
        ) AS digits
    FROM bronze_ingest_transactions
    WHERE transaction_id IS NOT NULL
), compared AS (
    SELECT
        *,
        if(isfinite(try_cast(digits AS DOUBLE)), try_cast(digits AS DOUBLE), NULL) AS amount,
        n * round(amount * 10000)::HUGEINT - total AS gap
    FROM landed JOIN profiles USING (account_id)
)
SELECT DISTINCT transaction_id, account_id, amount, threshold
FROM compared
WHERE gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total)
