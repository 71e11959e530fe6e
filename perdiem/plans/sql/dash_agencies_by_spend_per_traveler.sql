SELECT row_number() OVER (
        ORDER BY round(gasto_per_capita, 6) DESC NULLS LAST, nome_do_orgao_superior NULLS FIRST
    )::INT AS position,
    nome_do_orgao_superior, gasto_per_capita
FROM gold_spend_per_traveler
QUALIFY position <= 20
