SELECT * EXCLUDE (first), first.source_path, first.source_year, first.ingested_at
FROM (
    SELECT * EXCLUDE (source_path, source_year, ingested_at),
        min(struct_pack(ingested_at, source_path, source_year)) AS first
    FROM typed_legs
    GROUP BY ALL
)
