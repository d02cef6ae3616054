SELECT * FROM gold_transactions ORDER BY transaction_id NULLS LAST LIMIT 10
