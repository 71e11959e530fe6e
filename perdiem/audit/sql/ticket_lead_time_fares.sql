SELECT meio_de_transporte,
    CASE
        WHEN first_day - data_da_emissao_compra < 0 THEN 'after_start'
        WHEN first_day - data_da_emissao_compra <= 6 THEN '0-6'
        WHEN first_day - data_da_emissao_compra <= 13 THEN '7-13'
        WHEN first_day - data_da_emissao_compra <= 29 THEN '14-29'
        WHEN first_day - data_da_emissao_compra >= 30 THEN '30+'
        ELSE 'unknown'
    END AS lead_band,
    count(*) AS tickets,
    avg(valor_da_passagem) AS mean_fare,
    coalesce(sum(taxa_de_servico), 0) AS total_fees
FROM silver_tickets
LEFT JOIN trip_starts USING (identificador_do_processo_de_viagem)
WHERE valor_da_passagem IS NOT NULL
GROUP BY ALL
