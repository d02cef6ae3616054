-- The delivery of each client that counts, still as text.
SELECT * FROM raw_bank_details
QUALIFY row_number() OVER (
    PARTITION BY client_id ORDER BY landed_at DESC, joined_bank DESC, gender DESC, country DESC
) = 1
