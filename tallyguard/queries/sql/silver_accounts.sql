SELECT * REPLACE (
    lower(trim(account_type, ' ')) AS account_type,
    lower(trim(status, ' ')) AS status,
    CASE WHEN regexp_full_match(opened_at, '\d{4}-\d\d-\d\d')
        THEN try_strptime(opened_at, '%Y-%m-%d')::DATE END AS opened_at
)
FROM winning_accounts
