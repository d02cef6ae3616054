WITH history AS (
    SELECT customer_id, country
    FROM early_transactions JOIN account_owners USING (account_id)
    WHERE country <> ''
)
SELECT DISTINCT
    transaction_id, customer_id, country, coalesce(seen, 0) AS country_count, customer_count
FROM transaction_deliveries
JOIN account_owners USING (account_id)
JOIN (SELECT customer_id, count(*) AS customer_count FROM history GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT *, count(*) AS seen FROM history GROUP BY ALL) USING (customer_id, country)
WHERE landed_at >= '2024-03-01' AND transaction_id IS NOT NULL AND country <> ''
    AND customer_count >= 20 AND country_count * 20 < customer_count
