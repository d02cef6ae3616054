SELECT
    high_amount,
    frequency_spike,
    unusual_country,
    failed_logins,
    count(*) AS row_count,
    count(fraud_label) AS labelled_rows,
    count(*) FILTER (fraud_label = 1) AS fraud_rows,
    fraud_rows / nullif(labelled_rows, 0) AS fraud_rate,
    fraud_rows / nullif(sum(fraud_rows) OVER (), 0) AS fraud_share
FROM transaction_signals LEFT JOIN latest_verdicts USING (transaction_id)
GROUP BY high_amount, frequency_spike, unusual_country, failed_logins
