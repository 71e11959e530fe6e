WITH RECURSIVE journeys AS (
    SELECT DISTINCT struct_pack(cpf_viajante, nome) AS traveler, struct_pack(
        nome_orgao_solicitante, periodo_data_de_inicio, periodo_data_de_fim,
        destino_principal_cidade, destino_principal_uf
    ) AS journey
    FROM gold_trip_fact
    WHERE nome IS NOT NULL AND regexp_matches(cpf_viajante, '[0-9]')
        AND nome_orgao_solicitante IS NOT NULL AND duracao_dias IS NOT NULL
        AND destino_principal_cidade IS NOT NULL
),
links AS (
    SELECT DISTINCT a.traveler, b.traveler AS companion
    FROM journeys AS a JOIN journeys AS b USING (journey)
    WHERE a.traveler <> b.traveler
),
reached AS (
    SELECT traveler, traveler AS origin FROM links
    UNION
    SELECT companion, origin FROM reached JOIN links USING (traveler) WHERE origin < companion
)
SELECT traveler.cpf_viajante, traveler.nome,
    origin.cpf_viajante AS group_cpf, origin.nome AS group_nome,
    count(*) OVER (PARTITION BY origin) AS group_size
FROM (SELECT traveler, min(origin) AS origin FROM reached GROUP BY ALL)
