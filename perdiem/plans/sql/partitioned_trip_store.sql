SELECT source_year, nome_do_orgao_superior,
    count(*) AS row_count,
    count(DISTINCT identificador_do_processo_de_viagem) AS trip_ids
FROM viagem
GROUP BY ALL
