SELECT viagem_urgente, avg(valor_total_viagem) AS gasto_medio, count(*) AS qtd_viagens
FROM measured_trips
GROUP BY ALL
