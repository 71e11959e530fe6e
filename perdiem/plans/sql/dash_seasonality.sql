SELECT row_number() OVER (
        ORDER BY mes NULLS LAST
    )::INT AS position,
    mes, strftime(make_date(2000, mes, 1), '%b') AS mes_nome, qtd_viagens
FROM gold_monthly_seasonality
