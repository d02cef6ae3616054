SELECT
    transaction_id,
    amount,
    txn_count::DOUBLE AS txn_count,
    avg_txn_amount,
    coalesce(stddev_txn_amount, 0) AS stddev_txn_amount,
    is_high_value::DOUBLE AS is_high_value,
    fraud_label
FROM gold_transactions JOIN latest_verdicts USING (transaction_id)
WHERE amount IS NOT NULL AND account_id IS NOT NULL
