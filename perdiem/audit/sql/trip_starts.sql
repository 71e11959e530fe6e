SELECT identificador_do_processo_de_viagem, min(periodo_data_de_inicio) AS first_day
FROM silver_trips
GROUP BY ALL
