SELECT row_number() OVER (
        ORDER BY round(gasto_total, 2) DESC, nome_do_orgao_superior NULLS FIRST
    )::INT AS position,
    nome_do_orgao_superior, gasto_total
FROM gold_agency_ranking
QUALIFY position <= 20
