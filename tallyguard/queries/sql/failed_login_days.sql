SELECT
    customer_id,
    attempted_at::DATE AS login_date,
    count(*) AS failed_count,
    min(attempted_at) AS first_failed_at,
    max(attempted_at) AS last_failed_at
FROM distinct_logins
WHERE outcome = 'failed' AND customer_id IS NOT NULL AND attempted_at IS NOT NULL
GROUP BY customer_id, login_date
HAVING failed_count >= 3
