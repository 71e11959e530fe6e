SELECT destino_principal_cidade, destino_principal_uf,
    count(*) AS qtd_viagens,
    sum(valor_total_viagem) AS gasto_total
FROM gold_trip_fact
GROUP BY ALL
ORDER BY qtd_viagens DESC, destino_principal_cidade NULLS FIRST, destino_principal_uf NULLS FIRST
LIMIT 100
