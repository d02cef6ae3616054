SELECT * FROM account_amount_profile
