WITH segments AS (
    SELECT
        *,
        unnest(['risk_category', 'account_type', 'status', 'txn_type']) AS dimension,
        unnest([risk_category, account_type, status, txn_type]) AS segment
    FROM gold_transactions LEFT JOIN latest_verdicts USING (transaction_id)
)
SELECT
    dimension,
    segment,
    count(*) AS row_count,
    count(DISTINCT account_id) AS account_count,
    count(*) FILTER (is_high_value = 1) AS high_value_rows,
    coalesce(fsum(amount), 0) AS total_amount,
    count(fraud_label) AS labelled_rows,
    count(*) FILTER (fraud_label = 1) AS fraud_rows,
    fraud_rows / nullif(labelled_rows, 0) AS fraud_rate
FROM segments
GROUP BY dimension, segment
