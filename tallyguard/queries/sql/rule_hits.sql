SELECT rule_id, transaction_id, rule_name, account_id, customer_id, txn_date, amount
FROM rule_matches
WHERE enabled
