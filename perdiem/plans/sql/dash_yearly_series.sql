SELECT row_number() OVER (
        ORDER BY ano NULLS FIRST
    )::INT AS position,
    ano, gasto_total, qtd_viagens
FROM gold_yearly_trend
