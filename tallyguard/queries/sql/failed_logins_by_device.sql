SELECT
    device_id,
    attempted_at::DATE AS login_date,
    count(DISTINCT customer_id) FILTER (outcome = 'failed') AS failed_customers,
    count(*) FILTER (outcome = 'failed') AS failed_count,
    count(*) AS attempt_count
FROM distinct_logins
WHERE device_id <> '' AND attempted_at IS NOT NULL
GROUP BY device_id, login_date
HAVING failed_customers >= 3
