SELECT
    src,
    key_value,
    count(*) AS row_count,
    count(DISTINCT version) AS version_count,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM delivered_keys
GROUP BY src, key_value
HAVING count(*) > 1
