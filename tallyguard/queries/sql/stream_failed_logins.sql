SELECT customer_id, attempted_at::DATE AS login_date, count(*) AS failed_count
FROM distinct_logins
WHERE outcome = 'failed' AND customer_id IS NOT NULL
    AND received_at BETWEEN attempted_at AND attempted_at + INTERVAL 1 HOUR
GROUP BY customer_id, login_date
HAVING failed_count >= 3
