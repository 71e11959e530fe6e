SELECT nome_do_orgao_superior,
    sum(valor_total_viagem) AS gasto_total,
    count(DISTINCT cpf_viajante) AS qtd_viajantes_distintos,
    gasto_total / nullif(qtd_viajantes_distintos, 0) AS gasto_per_capita
FROM measured_trips
GROUP BY nome_do_orgao_superior
