WITH delivered AS (
    SELECT 'dob' AS column_name, dob AS raw_value FROM raw_customers
    UNION ALL SELECT 'updated_at', updated_at FROM raw_customers
    UNION ALL SELECT 'opened_at', opened_at FROM raw_accounts
    UNION ALL SELECT 'txn_date', txn_date FROM raw_transactions
)
SELECT
    column_name,
    raw_value,
    CASE
        WHEN regexp_full_match(raw_value, '\d\d-\d\d-\d{4}')
            THEN try_strptime(raw_value, '%d-%m-%Y')
        WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d')
            THEN try_strptime(raw_value, '%Y-%m-%d')
    END::DATE AS parsed_date,
    CASE WHEN parsed_date IS NOT NULL THEN if(raw_value[3] = '-', 'dd-MM-yyyy', 'yyyy-MM-dd') END
        AS layout,
    count(*) AS row_count
FROM delivered
WHERE raw_value IS NOT NULL
GROUP BY column_name, raw_value
