-- Every delivered customer version with its cleaned values. precedence 1 is the winner of its id.
SELECT
    customer_id,
    full_name,
    lower(trim(email, ' ')) AS email,
    birthday AS dob,
    lower(trim(risk_category, ' ')) AS risk_category,
    day AS updated_at,
    landed_at,
    precedence,
    (birthday IS NULL AND raw.dob IS NOT NULL) OR (day IS NULL AND raw.updated_at IS NOT NULL)
        AS unreadable
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(dob, '\d\d-\d\d-\d{4}')
            THEN try_strptime(dob, '%d-%m-%Y')::DATE END AS birthday,
        CASE WHEN regexp_full_match(updated_at, '\d\d-\d\d-\d{4}')
            THEN try_strptime(updated_at, '%d-%m-%Y')::DATE END AS day,
        row_number() OVER (
            PARTITION BY customer_id
            ORDER BY day DESC, landed_at DESC, full_name DESC, email DESC, dob DESC,
                risk_category DESC, updated_at DESC
        ) AS precedence
    FROM raw_customers
) AS raw
