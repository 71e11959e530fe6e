SELECT row_number() OVER (
        ORDER BY round(z_score, 9) DESC, identificador_do_processo_de_viagem NULLS FIRST,
            nome_do_orgao_superior NULLS FIRST, nome NULLS FIRST, ano NULLS FIRST
    )::INT AS position,
    identificador_do_processo_de_viagem AS trip_id, nome_do_orgao_superior AS agency,
    nome AS traveler, ano AS year, valor_total_viagem AS total_value, z_score
FROM gold_zscore_outliers
QUALIFY position <= 200
