-- Mean and deviation come from whole numbers, so that accounts with equal ones really tie.
SELECT
    account_id,
    count(transaction_id) AS txn_count,
    count(units) AS amount_count,
    sum(units) / (amount_count * 1e4) AS avg_txn_amount,
    sqrt(
        (amount_count * sum(units * units) - sum(units) * sum(units))
        / nullif(amount_count * (amount_count - 1) * 1e8, 0)
    ) AS stddev_txn_amount
FROM (SELECT *, round(amount * 10000)::HUGEINT AS units FROM silver_transactions)
WHERE account_id IS NOT NULL
GROUP BY account_id
