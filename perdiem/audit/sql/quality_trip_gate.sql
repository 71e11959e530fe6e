SELECT identificador_do_processo_de_viagem, nome_do_orgao_superior,
    periodo_data_de_inicio, periodo_data_de_fim, valor_total_viagem,
    list_filter([
        CASE WHEN coalesce(identificador_do_processo_de_viagem, '') = '' THEN 'missing_id' END,
        CASE WHEN coalesce(nome_do_orgao_superior, '') = '' THEN 'missing_agency' END,
        CASE WHEN duracao_dias IS NULL THEN 'missing_date' END,
        CASE WHEN duracao_dias < 0 THEN 'end_before_start' END,
        CASE WHEN round(valor_total_viagem, 2) < 0 THEN 'negative_value' END
    ], lambda rule: rule IS NOT NULL) AS failed_rules
FROM measured_trips
WHERE len(failed_rules) > 0
