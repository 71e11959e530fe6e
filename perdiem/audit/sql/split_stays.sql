WITH parts AS (
    SELECT struct_pack(cpf_viajante, nome, destino_principal_cidade, destino_principal_uf) AS stay,
        identificador_do_processo_de_viagem AS id,
        min(periodo_data_de_inicio) AS first_day, max(periodo_data_de_fim) AS last_day,
        max(valor_total_viagem) AS cost
    FROM gold_trip_fact
    WHERE nome IS NOT NULL AND regexp_matches(cpf_viajante, '[0-9]') AND id IS NOT NULL
        AND destino_principal_cidade IS NOT NULL AND duracao_dias >= 0
    GROUP BY ALL
),
beginnings AS (
    SELECT stay, first_day
    FROM parts
    WHERE NOT EXISTS (
        SELECT 1 FROM parts AS earlier
        WHERE earlier.stay IS NOT DISTINCT FROM parts.stay
            AND parts.first_day BETWEEN earlier.first_day + 1 AND earlier.last_day + 3
    )
),
stays AS (
    SELECT stay, began AS periodo_data_de_inicio, max(last_day) AS periodo_data_de_fim,
        count(*) AS qtd_viagens, sum(cost) AS gasto_total
    FROM (
        SELECT *, (
            SELECT max(beginnings.first_day) FROM beginnings
            WHERE beginnings.stay IS NOT DISTINCT FROM parts.stay
                AND beginnings.first_day <= parts.first_day
        ) AS began
        FROM parts
    )
    GROUP BY ALL
)
SELECT stay.*, * EXCLUDE (stay) FROM stays WHERE qtd_viagens > 1
