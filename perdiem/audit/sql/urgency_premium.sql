SELECT nome_do_orgao_superior, count(*) AS urgent_trips, count(usual) AS compared_trips,
    sum(valor_total_viagem) FILTER (usual IS NOT NULL) AS urgent_cost,
    sum(usual) AS regular_cost,
    CASE WHEN regular_cost >= 0.005 THEN urgent_cost / regular_cost END AS cost_ratio
FROM (
    SELECT *, avg(valor_total_viagem) FILTER (NOT viagem_urgente) OVER (
        PARTITION BY nome_do_orgao_superior, ano, meio_de_transporte_principal, duracao_dias,
            destino_principal_cidade IS NOT NULL AND destino_principal_uf IS NULL
    ) AS usual
    FROM gold_trip_fact
)
WHERE viagem_urgente
GROUP BY nome_do_orgao_superior
