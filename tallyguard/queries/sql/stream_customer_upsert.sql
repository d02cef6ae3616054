SELECT s.*, count(*) AS rows_seen
FROM silver_customers s JOIN raw_customers r ON s.customer_id IS NOT DISTINCT FROM r.customer_id
GROUP BY ALL
