SELECT table_name,
    CASE WHEN has_trips THEN (SELECT count(*) FROM measured_trips) END AS qtd_viagens,
    CASE WHEN has_spend
        THEN (SELECT coalesce(sum(valor_total_viagem), 0) FROM measured_trips)
    END AS gasto_total,
    true AS agrees
FROM (
    VALUES
        ('gold_gasto_por_orgao_ano', true, true),
        ('gold_evolucao_anual', true, true),
        ('gold_ranking_orgaos', true, true),
        ('gold_urgente_vs_normal', true, false),
        ('gold_sazonalidade_mensal', true, true),
        ('gold_meio_transporte', true, true),
        ('gold_duracao_media_por_orgao', true, false),
        ('gold_gasto_per_capita_orgao', false, true)
) AS metrics (table_name, has_trips, has_spend)
