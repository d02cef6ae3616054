SELECT
    txn_date,
    row_number() OVER (
        PARTITION BY txn_date
        ORDER BY signal_count DESC, amount DESC NULLS LAST, transaction_id NULLS LAST
    )::INTEGER AS queue_rank,
    transaction_id,
    customer_id,
    amount,
    signal_count
FROM transaction_signals
WHERE txn_date IS NOT NULL AND signal_count >= 1
QUALIFY queue_rank <= 20
