SELECT meio_de_transporte_principal,
    sum(valor_total_viagem) AS gasto_total,
    count(*) AS qtd_viagens,
    avg(valor_total_viagem) AS gasto_medio
FROM gold_trip_fact
GROUP BY ALL
