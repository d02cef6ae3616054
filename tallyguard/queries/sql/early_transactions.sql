-- Silver transactions as they stood before March. units is the amount in ten-thousandths.
SELECT *, round(amount * 10000)::HUGEINT AS units
FROM transaction_deliveries
WHERE landed_at < '2024-03-01'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY precedence) = 1
