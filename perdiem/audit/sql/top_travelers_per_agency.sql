SELECT nome_do_orgao_superior, ano,
    row_number() OVER (
        PARTITION BY nome_do_orgao_superior, ano
        ORDER BY round(gasto_total, 2) DESC, cpf_viajante NULLS FIRST, nome NULLS FIRST
    )::INT AS position,
    cpf_viajante, nome, gasto_total, qtd_viagens
FROM (
    SELECT nome_do_orgao_superior, ano, cpf_viajante, nome,
        sum(valor_total_viagem) AS gasto_total,
        count(*) AS qtd_viagens
    FROM measured_trips
    GROUP BY ALL
)
QUALIFY position <= 10
