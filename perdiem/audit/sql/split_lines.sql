SELECT file_path, line_no,
    nullif(lower(regexp_extract(
        file_path, '^[^/]+/[^/]*_(Viagem|Pagamento|Passagem|Trecho)\.csv$', 1
    )), '') AS table_name,
    regexp_extract(file_path, '(?:^|/)(\d{4})_[^/]*$', 1) AS source_year,
    CASE WHEN regexp_matches(line, '[^\x00-\x20]') THEN [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ';', '("(?:\\"|[^"])*"|[^;]*);', 1)
    ] END AS fields
FROM (
    SELECT file_path, line_no, array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''
    ) AS line
    FROM linhas_csv
)
