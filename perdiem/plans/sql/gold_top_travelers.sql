SELECT cpf_viajante, nome,
    sum(valor_total_viagem) AS gasto_total,
    count(*) AS qtd_viagens
FROM measured_trips
GROUP BY ALL
ORDER BY round(gasto_total, 2) DESC, cpf_viajante NULLS FIRST, nome NULLS FIRST
LIMIT 100
