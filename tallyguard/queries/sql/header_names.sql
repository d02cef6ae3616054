-- The cleaned names of each distinct header, in order.
SELECT src, header, list(clean_name ORDER BY position) AS names
FROM clean_column_names
GROUP BY src, header
