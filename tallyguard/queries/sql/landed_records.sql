-- Each line that is not blank, with its values and its header's names.
SELECT
    *,
    len(fields) = len(names) AND list_unique(names) = len(names) AS is_regular,
    is_regular AND list_has_all(expected, names) AS fits
FROM (SELECT line_id, list(value ORDER BY position) AS fields FROM landed_fields GROUP BY line_id)
JOIN landing_lines USING (line_id)
JOIN header_names USING (src, header)
JOIN source_schemas USING (src)
