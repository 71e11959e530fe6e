SELECT file_path, list(column_name ORDER BY position) AS names
FROM header_name_map
GROUP BY file_path
HAVING NOT bool_or(clashes OR column_name = '')
