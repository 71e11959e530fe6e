SELECT table_name,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    list_sort(list_distinct(list(CASE WHEN row_count > 0 THEN source_year END))) AS source_years,
    list_sort(list_distinct(flatten(list(names)) || ['source_path', 'source_year', 'ingested_at']))
        AS column_names
FROM (VALUES ('viagem'), ('pagamento'), ('passagem'), ('trecho')) AS known (table_name)
LEFT JOIN source_file_audit USING (table_name)
LEFT JOIN accepted_files USING (file_path)
GROUP BY table_name
