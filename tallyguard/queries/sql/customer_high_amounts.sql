WITH customers AS (
    SELECT
        customer_id, avg(amount) AS avg_amount, stddev_samp(amount) AS stddev_amount,
        count(units) AS n, sum(units) AS total, sum(units * units) AS squares
    FROM owned_transactions
    GROUP BY customer_id
)
SELECT
    transaction_id, customer_id, account_id, amount, avg_amount, stddev_amount,
    (amount - avg_amount) / stddev_amount AS z_score
FROM (SELECT *, n * units - total AS gap FROM owned_transactions JOIN customers USING (customer_id))
WHERE gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total)
