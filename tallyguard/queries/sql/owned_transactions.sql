-- Silver transactions with their account and customer. units is the amount in ten-thousandths.
SELECT
    t.*, a.account_type, a.status, a.customer_id, a.dob, a.risk_category,
    round(t.amount * 10000)::HUGEINT AS units
FROM silver_transactions t LEFT JOIN account_owners a USING (account_id)
