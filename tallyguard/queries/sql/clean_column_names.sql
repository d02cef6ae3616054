WITH headers AS (
    SELECT DISTINCT
        src, header, regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM landing_lines
), names AS (
    SELECT src, header, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS field
    FROM headers
)
SELECT
    src,
    header,
    position,
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS raw_name,
    regexp_replace(
        regexp_replace(
            lower(regexp_replace(raw_name, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')), '[ =-]', '_', 'g'
        ),
        '[(){};,]', '', 'g'
    ) AS clean_name,
    count(*) OVER (PARTITION BY src, header, clean_name) > 1 AS collides
FROM names
