-- Each pair of a rule, enabled or not, and a gold row that meets it.
SELECT r.rule_id, r.rule_name, r.enabled, g.*
FROM fraud_rules r
JOIN gold_transactions g
    ON (r.txn_type IS NULL OR lower(trim(r.txn_type, ' ')) = g.txn_type)
    AND (r.account_type IS NULL OR lower(trim(r.account_type, ' ')) = g.account_type)
    AND (r.status IS NULL OR lower(trim(r.status, ' ')) = g.status)
    AND (r.risk_category IS NULL OR lower(trim(r.risk_category, ' ')) = g.risk_category)
    AND (r.min_amount IS NULL OR g.amount >= r.min_amount)
    AND (r.max_txn_count IS NULL OR g.txn_count <= r.max_txn_count)
    AND (r.high_value_only IS NOT TRUE OR g.is_high_value = 1)
