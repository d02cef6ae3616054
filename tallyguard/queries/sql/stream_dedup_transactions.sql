SELECT * REPLACE (min(landed_at) AS landed_at) FROM raw_transactions GROUP BY ALL
