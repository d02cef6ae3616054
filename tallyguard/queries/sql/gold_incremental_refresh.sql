WITH old AS (
    SELECT transaction_id, account_id, round(amount * 10000)::HUGEINT AS units
    FROM transaction_deliveries
    WHERE landed_at < '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY precedence) = 1
), sums AS (
    SELECT account_id, count(units) AS n, sum(units) AS total, sum(units * units) AS squares
    FROM old GROUP BY account_id
), old_flags AS (
    SELECT
        transaction_id,
        n * units - total AS gap,
        if(gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total), 1, 0) AS high
    FROM old LEFT JOIN sums USING (account_id)
)
SELECT g.*, o.high AS was_high_value
FROM gold_transactions g
LEFT JOIN old_flags o ON g.transaction_id IS NOT DISTINCT FROM o.transaction_id
