SELECT cpf_viajante, nome, identificador_do_processo_de_viagem AS id,
    periodo_data_de_inicio AS first_day, periodo_data_de_fim AS last_day
FROM silver_trips
WHERE nome IS NOT NULL AND regexp_matches(cpf_viajante, '[0-9]') AND first_day <= last_day
