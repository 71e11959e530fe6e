SELECT *,
    coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0) + coalesce(valor_outros_gastos, 0)
        - coalesce(valor_devolucao, 0) AS valor_total_viagem,
    year(periodo_data_de_inicio)::INT AS ano,
    month(periodo_data_de_inicio)::INT AS mes,
    (periodo_data_de_fim - periodo_data_de_inicio)::INT AS duracao_dias
FROM silver_trips
