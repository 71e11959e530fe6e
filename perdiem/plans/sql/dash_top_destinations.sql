SELECT row_number() OVER (
        ORDER BY qtd_viagens DESC, destino_principal_cidade NULLS FIRST,
            destino_principal_uf NULLS FIRST
    )::INT AS position,
    destino_principal_cidade AS city, destino_principal_uf AS state,
    qtd_viagens AS trips, gasto_total AS total_spend
FROM gold_top_destinations
