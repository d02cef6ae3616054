WITH days AS (
    SELECT * FROM customer_deliveries
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY precedence) = 1
), changes AS (
    SELECT * FROM days
    QUALIFY lag([risk_category]) OVER (PARTITION BY customer_id ORDER BY updated_at)
        IS DISTINCT FROM [risk_category]
)
SELECT
    customer_id,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
    risk_category,
    valid_to IS NULL AS is_current
FROM changes
