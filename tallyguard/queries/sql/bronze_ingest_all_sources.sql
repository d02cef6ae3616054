SELECT
    src,
    column_name,
    count(line_id) AS row_count,
    count(*) FILTER (NOT fits) AS rescued_rows,
    count(fields[list_position(names, column_name)]) AS filled_rows,
    count(DISTINCT fields[list_position(names, column_name)]) AS distinct_values
FROM (SELECT src, unnest(expected) AS column_name FROM source_schemas)
LEFT JOIN landed_records USING (src)
GROUP BY src, column_name
