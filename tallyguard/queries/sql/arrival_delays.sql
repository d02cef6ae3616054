WITH first_landings AS (
    SELECT transaction_id, min(landed_at)::DATE AS landed_on FROM raw_transactions GROUP BY ALL
)
SELECT
    (landed_on - txn_date)::INTEGER AS delay_days,
    count(*) AS txn_count,
    sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM silver_transactions JOIN first_landings USING (transaction_id)
WHERE txn_date IS NOT NULL
GROUP BY delay_days
