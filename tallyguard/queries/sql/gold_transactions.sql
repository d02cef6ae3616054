SELECT
    f.*, p.avg_txn_amount, p.stddev_txn_amount, p.txn_count,
    coalesce(d.numerator > 4 * d.denominator, false)::INTEGER AS is_high_value
FROM gold_fact f
LEFT JOIN account_amount_profile p USING (account_id)
LEFT JOIN amount_deviations d ON f.transaction_id IS NOT DISTINCT FROM d.transaction_id
