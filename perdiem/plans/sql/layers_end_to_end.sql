SELECT nome_do_orgao_superior, year(periodo_data_de_inicio)::INT AS ano,
    sum(
        coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0)
            + coalesce(valor_outros_gastos, 0) - coalesce(valor_devolucao, 0)
    ) AS gasto_total,
    count(*) AS qtd_viagens
FROM (
    SELECT DISTINCT * EXCLUDE (source_path, source_year) REPLACE (
        CASE upper(trim(viagem_urgente, ' '))
            WHEN 'SIM' THEN true WHEN 'NAO' THEN false WHEN 'NÃO' THEN false
        END AS viagem_urgente,
        CASE WHEN regexp_full_match(periodo_data_de_inicio, '\d\d/\d\d/\d{4}')
            AND periodo_data_de_inicio NOT LIKE '%0000'
            THEN try_strptime(periodo_data_de_inicio, '%d/%m/%Y')::DATE
        END AS periodo_data_de_inicio,
        CASE WHEN regexp_full_match(periodo_data_de_fim, '\d\d/\d\d/\d{4}')
            AND periodo_data_de_fim NOT LIKE '%0000'
            THEN try_strptime(periodo_data_de_fim, '%d/%m/%Y')::DATE
        END AS periodo_data_de_fim,
        list_filter(
            [TRY_CAST(replace(replace(valor_diarias, '.', ''), ',', '.') AS DOUBLE)],
            lambda x: isfinite(x)
        )[1] AS valor_diarias,
        list_filter(
            [TRY_CAST(replace(replace(valor_passagens, '.', ''), ',', '.') AS DOUBLE)],
            lambda x: isfinite(x)
        )[1] AS valor_passagens,
        list_filter(
            [TRY_CAST(replace(replace(valor_devolucao, '.', ''), ',', '.') AS DOUBLE)],
            lambda x: isfinite(x)
        )[1] AS valor_devolucao,
        list_filter(
            [TRY_CAST(replace(replace(valor_outros_gastos, '.', ''), ',', '.') AS DOUBLE)],
            lambda x: isfinite(x)
        )[1] AS valor_outros_gastos
    )
    FROM loaded_trips
)
GROUP BY ALL
