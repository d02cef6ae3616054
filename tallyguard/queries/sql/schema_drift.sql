WITH files AS (
    SELECT DISTINCT src, file_name, header, names, expected
    FROM landing_lines JOIN header_names USING (src, header) JOIN source_schemas USING (src)
), places AS (
    SELECT
        *,
        list_position(names, column_name) AS found_at,
        list_position(expected, column_name) AS expected_at
    FROM (SELECT *, unnest(list_distinct(names || expected)) AS column_name FROM files)
)
SELECT DISTINCT
    src,
    file_name,
    column_name,
    CASE
        WHEN expected_at IS NULL THEN 'added'
        WHEN found_at IS NULL THEN 'missing'
        WHEN rank() OVER (alike ORDER BY found_at) <> rank() OVER (alike ORDER BY expected_at)
            THEN 'moved'
    END AS drift
FROM places
WINDOW alike AS (PARTITION BY src, file_name, header, found_at + expected_at IS NULL)
QUALIFY drift IS NOT NULL
