-- Each field of each line that is not blank, with its header name and why it fills no column.
WITH lines AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM landing_lines JOIN source_schemas USING (src)
    WHERE trim(line, ' ') <> ''
), fields AS (
    SELECT *, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS field
    FROM lines
)
SELECT
    line_id,
    position,
    src,
    names[position] AS column_name,
    nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS value,
    CASE
        WHEN position > len(names) THEN 'surplus'
        WHEN NOT list_contains(expected, column_name) THEN 'unknown_column'
        WHEN list_position(names, column_name) < position THEN 'repeated_column'
    END AS reason
FROM fields JOIN header_names USING (src, header)
