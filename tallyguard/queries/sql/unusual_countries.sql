SELECT
    customer_id,
    country,
    count(*) AS country_count,
    sum(count(*)) OVER (PARTITION BY customer_id)::BIGINT AS customer_count,
    country_count / customer_count AS share
FROM owned_transactions
WHERE customer_id IS NOT NULL AND country <> ''
GROUP BY customer_id, country
QUALIFY customer_count >= 20 AND country_count * 20 < customer_count
