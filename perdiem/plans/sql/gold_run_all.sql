SELECT 'gold_fato_viagem' AS table_name, count(*) AS row_count FROM gold_trip_fact
UNION ALL SELECT 'gold_gasto_por_orgao_ano', count(*) FROM gold_spend_by_agency_year
UNION ALL SELECT 'gold_evolucao_anual', count(*) FROM gold_yearly_trend
UNION ALL SELECT 'gold_ranking_orgaos', count(*) FROM gold_agency_ranking
UNION ALL SELECT 'gold_custo_medio_por_viagem', count(*) FROM gold_average_trip_cost
UNION ALL SELECT 'gold_top_viajantes', count(*) FROM gold_top_travelers
UNION ALL SELECT 'gold_urgente_vs_normal', count(*) FROM gold_urgent_vs_regular
UNION ALL SELECT 'gold_sazonalidade_mensal', count(*) FROM gold_monthly_seasonality
UNION ALL SELECT 'gold_meio_transporte', count(*) FROM gold_transport_modes
UNION ALL SELECT 'gold_duracao_media_por_orgao', count(*) FROM gold_agency_duration
UNION ALL SELECT 'gold_top_destinos', count(*) FROM gold_top_destinations
UNION ALL SELECT 'gold_gasto_per_capita_orgao', count(*) FROM gold_spend_per_traveler
UNION ALL SELECT 'gold_outliers', count(*) FROM gold_zscore_outliers
