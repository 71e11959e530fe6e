SELECT (3 - bit_count(grouping(nome_do_orgao_superior, nome_orgao_solicitante, ano)))::INT AS level,
    nome_do_orgao_superior, nome_orgao_solicitante, ano,
    coalesce(sum(valor_total_viagem), 0) AS gasto_total,
    count(*) AS qtd_viagens,
    count(DISTINCT cpf_viajante) AS qtd_viajantes_distintos
FROM measured_trips
GROUP BY ROLLUP (nome_do_orgao_superior, nome_orgao_solicitante, ano)
