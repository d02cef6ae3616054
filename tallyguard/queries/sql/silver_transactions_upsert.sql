SELECT
    s.*,
    CASE
        WHEN e.landed_at IS NULL THEN 'inserted'
        WHEN s.landed_at >= '2024-03-01' THEN 'updated'
        ELSE 'kept'
    END AS merge_result
FROM silver_transactions s
LEFT JOIN early_transactions e ON s.transaction_id IS NOT DISTINCT FROM e.transaction_id
