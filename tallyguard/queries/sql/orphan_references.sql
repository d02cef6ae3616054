SELECT
    'transaction_account' AS relation,
    account_id AS missing_id,
    count(*) AS referring_rows,
    count(*) AS transaction_rows,
    coalesce(fsum(amount), 0) AS total_amount
FROM silver_transactions ANTI JOIN silver_accounts USING (account_id)
GROUP BY account_id
UNION ALL
SELECT
    'account_customer',
    a.customer_id,
    count(DISTINCT [a.account_id]),
    count(t.account_id),
    coalesce(fsum(amount), 0)
FROM silver_accounts a
ANTI JOIN silver_customers USING (customer_id)
LEFT JOIN silver_transactions t ON a.account_id = t.account_id
GROUP BY a.customer_id
