-- For each amount above its account's mean, the square of its distance from the mean in sample
-- deviations, as an exact fraction of whole numbers.
SELECT
    transaction_id,
    (n * units - total) * (n * units - total) * (n - 1) AS numerator,
    n * (n * squares - total * total) AS denominator
FROM (
    SELECT
        transaction_id,
        round(amount * 10000)::HUGEINT AS units,
        count(units) OVER account AS n,
        sum(units) OVER account AS total,
        sum(units * units) OVER account AS squares
    FROM silver_transactions
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id)
)
WHERE n * units > total
