SELECT identificador_do_processo_de_viagem, trips.nome_do_orgao_superior, situacao,
    periodo_data_de_inicio,
    round(sum(greatest(valor, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS paid_out,
    round(sum(greatest(-valor, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS refunded,
    round(sum(valor::DECIMAL(38, 6)), 2)::DOUBLE AS outstanding
FROM current_trips AS trips
JOIN silver_payments USING (identificador_do_processo_de_viagem)
WHERE lower(trim(situacao, ' ')) IN ('cancelada', 'não realizada', 'nao realizada')
GROUP BY ALL
HAVING outstanding > 0
