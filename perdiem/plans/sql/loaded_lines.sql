SELECT table_name, file_path AS source_path, source_year,
    map(names, [nullif(fields[i], '') FOR i IN range(1, len(names) + 1)]) AS field
FROM split_lines
JOIN accepted_files USING (file_path)
WHERE line_no <> 1 AND fields IS NOT NULL
