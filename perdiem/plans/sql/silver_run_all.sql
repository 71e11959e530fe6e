SELECT *, rows_before - rows_after AS duplicates_removed
FROM (VALUES
    ('viagem', (SELECT count(*) FROM viagem), (SELECT count(*) FROM silver_trips)),
    ('pagamento', (SELECT count(*) FROM pagamento), (SELECT count(*) FROM silver_payments)),
    ('passagem', (SELECT count(*) FROM passagem), (SELECT count(*) FROM silver_tickets)),
    ('trecho', (SELECT count(*) FROM trecho), (SELECT count(*) FROM silver_legs))
) AS counts (table_name, rows_before, rows_after)
