-- Every delivered transaction with its cleaned values. precedence 1 is the winner of its id.
SELECT
    transaction_id,
    account_id,
    day AS txn_date,
    CASE WHEN regexp_full_match(txn_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN day + try_cast(txn_time AS TIME) END AS txn_ts,
    lower(trim(txn_type, ' ')) AS txn_type,
    money AS amount,
    lower(trim(country, ' ')) AS country,
    description,
    landed_at,
    precedence,
    raw.txn_date AS date_text,
    raw.amount AS amount_text,
    (day IS NULL AND date_text IS NOT NULL) OR (money IS NULL AND amount_text IS NOT NULL)
        AS unreadable
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d-\d\d')
            THEN try_strptime(txn_date, '%Y-%m-%d')::DATE END AS day,
        regexp_replace(replace(amount, ',', ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS digits,
        CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END AS money,
        row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY landed_at DESC, account_id DESC, txn_date DESC, txn_type DESC, amount DESC,
                txn_time DESC, country DESC, description DESC
        ) AS precedence
    FROM raw_transactions
) AS raw
