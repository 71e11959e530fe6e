WITH raw AS (
    UNPIVOT (
        SELECT 'viagem' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM viagem
        UNION ALL BY NAME
        SELECT 'pagamento' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM pagamento
        UNION ALL BY NAME
        SELECT 'passagem' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM passagem
        UNION ALL BY NAME
        SELECT 'trecho' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM trecho
    ) ON COLUMNS('^valor|^taxa|data|^hora|urgente|numero_diarias')
),
parsed AS (
    UNPIVOT (
        SELECT 'viagem' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM typed_trips
        UNION ALL BY NAME
        SELECT 'pagamento' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM typed_payments
        UNION ALL BY NAME
        SELECT 'passagem' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM typed_tickets
        UNION ALL BY NAME
        SELECT 'trecho' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM typed_legs
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
)
SELECT table_name, name AS column_name, row_count,
    row_count - raw.value AS nulls_before,
    row_count - parsed.value AS nulls_after,
    raw.value - parsed.value AS parse_failures
FROM raw
JOIN parsed USING (table_name, name, row_count)
