SELECT ano,
    sum(valor_total_viagem) AS gasto_total,
    count(*) AS qtd_viagens,
    avg(valor_total_viagem) AS gasto_medio_por_viagem
FROM measured_trips
GROUP BY ALL
