SELECT file_path, table_name,
    CASE WHEN table_name IS NULL THEN 'ignored' WHEN names IS NULL THEN 'rejected' ELSE 'loaded' END
        AS status,
    source_year,
    CASE WHEN status = 'loaded' THEN count(fields) - 1 END AS row_count,
    CASE WHEN status = 'loaded' THEN count(*) FILTER (len(fields) < len(names)) END AS short_rows,
    CASE WHEN status = 'loaded' THEN count(*) FILTER (len(fields) > len(names)) END AS long_rows
FROM split_lines
LEFT JOIN accepted_files USING (file_path)
GROUP BY file_path, table_name, source_year, names
