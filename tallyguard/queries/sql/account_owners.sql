-- Accounts with their customer's columns, all null if that customer is unknown.
SELECT a.account_id, a.account_type, a.status, c.customer_id, c.dob, c.risk_category
FROM silver_accounts a LEFT JOIN silver_customers c ON a.customer_id = c.customer_id
