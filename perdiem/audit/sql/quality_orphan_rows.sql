SELECT table_name, id AS identificador_do_processo_de_viagem, count(*) AS row_count
FROM (
    SELECT 'pagamento', identificador_do_processo_de_viagem FROM silver_payments
    UNION ALL SELECT 'passagem', identificador_do_processo_de_viagem FROM silver_tickets
    UNION ALL SELECT 'trecho', identificador_do_processo_de_viagem FROM silver_legs
) AS details (table_name, id)
WHERE NOT EXISTS (SELECT 1 FROM viagem WHERE viagem.identificador_do_processo_de_viagem = id)
GROUP BY ALL
