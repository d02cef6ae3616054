WITH numbered AS (
    SELECT
        *, row_number() OVER (PARTITION BY customer_id ORDER BY attempted_at, attempt_id) AS place
    FROM distinct_logins
    WHERE outcome IN ('failed', 'success') AND customer_id IS NOT NULL AND attempted_at IS NOT NULL
), successes AS (
    SELECT *, lag(place, 1, 0) OVER (PARTITION BY customer_id ORDER BY place) + 1 AS run_start
    FROM numbered
    WHERE outcome = 'success'
)
SELECT
    s.attempt_id, s.customer_id, s.attempted_at, s.device_id,
    s.place - s.run_start AS failed_count, f.attempted_at AS first_failed_at
FROM successes s JOIN numbered f ON s.customer_id = f.customer_id AND s.run_start = f.place
WHERE failed_count >= 3
