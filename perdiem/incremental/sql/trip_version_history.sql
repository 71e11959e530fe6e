SELECT identificador_do_processo_de_viagem,
    row_number() OVER in_time::INT AS version,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_time AS valid_to,
    situacao, nome_do_orgao_superior,
    coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0) + coalesce(valor_outros_gastos, 0)
        - coalesce(valor_devolucao, 0) AS valor_total_viagem
FROM (
    SELECT *
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (ingested_at))) AS stated FROM trips_per_load)
    QUALIFY stated IS DISTINCT FROM
        lag(stated) OVER (PARTITION BY identificador_do_processo_de_viagem ORDER BY ingested_at)
)
WINDOW in_time AS (PARTITION BY identificador_do_processo_de_viagem ORDER BY ingested_at)
