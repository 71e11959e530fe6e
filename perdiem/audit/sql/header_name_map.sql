SELECT *, count(*) OVER (PARTITION BY file_path, column_name) > 1 AS clashes
FROM (
    SELECT *, trim(regexp_replace(regexp_replace(
        lower(strip_accents(translate(header, 'ªº¹²³' || chr(160), 'ao123 '))),
        '[^\x00-\x7F]', '', 'g'), '[^a-z0-9]+', '_', 'g'), '_') AS column_name
    FROM (
        SELECT file_path, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS header
        FROM split_lines
        WHERE line_no = 1 AND table_name IS NOT NULL
    )
)
