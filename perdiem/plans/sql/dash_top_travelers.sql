SELECT row_number() OVER (
        ORDER BY round(gasto_total, 2) DESC, cpf_viajante NULLS FIRST, nome NULLS FIRST
    )::INT AS position,
    nome AS name, gasto_total AS total_spend, qtd_viagens AS trips
FROM gold_top_travelers
