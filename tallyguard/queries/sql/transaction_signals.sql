SELECT
    t.transaction_id,
    t.customer_id,
    t.txn_date,
    t.amount,
    (h.customer_id IS NOT NULL)::INTEGER AS high_amount,
    (s.customer_id IS NOT NULL)::INTEGER AS frequency_spike,
    (c.customer_id IS NOT NULL)::INTEGER AS unusual_country,
    (l.customer_id IS NOT NULL)::INTEGER AS failed_logins,
    high_amount + frequency_spike + unusual_country + failed_logins AS signal_count
FROM owned_transactions t
LEFT JOIN customer_high_amounts h ON t.transaction_id IS NOT DISTINCT FROM h.transaction_id
LEFT JOIN frequency_spikes s ON t.customer_id = s.customer_id AND t.txn_date = s.txn_date
LEFT JOIN unusual_countries c ON t.customer_id = c.customer_id AND t.country = c.country
LEFT JOIN failed_login_days l ON t.customer_id = l.customer_id AND t.txn_date = l.login_date
