SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(joined_bank, '\d{4}-\d\d?-\d\d?')
            THEN try_strptime(joined_bank, '%Y-%m-%d')
        WHEN regexp_full_match(joined_bank, '\d\d?-\d\d?-\d{4}')
            THEN coalesce(
                try_strptime(joined_bank, '%d-%m-%Y'), try_strptime(joined_bank, '%m-%d-%Y')
            )
    END::DATE AS joined_bank,
    lower(trim(gender, ' ')) AS gender,
    lower(trim(country, ' ')) AS country
)
FROM winning_clients
