WITH inferred AS (
    SELECT DISTINCT src, clean_name AS column_name
    FROM clean_column_names
    WHERE src = 'transactions' AND clean_name NOT IN ('', 'rescued', 'file_name', 'landed_at')
)
SELECT
    column_name,
    count(line_id) AS row_count,
    count(*) FILTER (NOT (is_regular AND list_has_all(all_columns, names))) AS rescued_rows,
    count(fields[list_position(names, column_name)]) AS filled_rows,
    count(DISTINCT fields[list_position(names, column_name)]) AS distinct_values
FROM (SELECT *, list(column_name) OVER () AS all_columns FROM inferred)
LEFT JOIN landed_records USING (src)
GROUP BY column_name
