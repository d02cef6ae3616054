WITH hits AS (
    SELECT customer_id, 'failed_logins' AS signal FROM failed_login_days
    UNION ALL SELECT customer_id, 'frequency_spike' FROM frequency_spikes
    UNION ALL SELECT customer_id, 'high_amount' FROM customer_high_amounts
    UNION ALL SELECT customer_id, 'unusual_country' FROM unusual_countries
)
SELECT
    customer_id,
    risk_category,
    count(DISTINCT signal)::INTEGER AS signal_count,
    count(*) AS hit_count,
    string_agg(DISTINCT signal, ',' ORDER BY signal) AS signals
FROM hits LEFT JOIN silver_customers USING (customer_id)
GROUP BY customer_id, risk_category
