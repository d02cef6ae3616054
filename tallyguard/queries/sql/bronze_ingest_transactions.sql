SELECT
    fields[list_position(names, 'transaction_id')] AS transaction_id,
    fields[list_position(names, 'account_id')] AS account_id,
    fields[list_position(names, 'txn_date')] AS txn_date,
    fields[list_position(names, 'txn_type')] AS txn_type,
    fields[list_position(names, 'amount')] AS amount,
    fields[list_position(names, 'txn_time')] AS txn_time,
    fields[list_position(names, 'country')] AS country,
    fields[list_position(names, 'description')] AS description,
    if(fits, NULL, line) AS rescued,
    file_name
FROM landed_records
WHERE src = 'transactions'
