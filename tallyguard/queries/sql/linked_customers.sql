WITH RECURSIVE traits AS (
    SELECT customer_id, 'email' AS kind, email AS trait
    FROM silver_customers
    WHERE customer_id IS NOT NULL AND email LIKE '%@%'
    UNION
    SELECT customer_id, 'device', device_id
    FROM distinct_logins SEMI JOIN silver_customers USING (customer_id)
    WHERE outcome = 'success' AND device_id <> ''
), reachable AS (
    SELECT customer_id, customer_id AS other FROM silver_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, theirs.customer_id
    FROM reachable r
    JOIN traits mine ON r.other = mine.customer_id
    JOIN traits theirs ON mine.kind = theirs.kind AND mine.trait = theirs.trait
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
