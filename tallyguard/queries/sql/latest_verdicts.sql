-- The last decided label of each transaction; at the same instant, fraud wins.
SELECT transaction_id, fraud_label
FROM fraud_labels
WHERE fraud_label IN (0, 1)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY labelled_at DESC, fraud_label DESC
) = 1
