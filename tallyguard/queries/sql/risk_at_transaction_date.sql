SELECT
    f.transaction_id, f.customer_id, f.txn_date,
    h.risk_category AS risk_then, h.valid_from, f.risk_category AS risk_now
FROM gold_fact f
LEFT JOIN customer_risk_history h
    ON f.customer_id = h.customer_id
    AND f.txn_date >= h.valid_from
    AND f.txn_date < coalesce(h.valid_to, 'infinity')
