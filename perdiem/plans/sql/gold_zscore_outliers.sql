SELECT identificador_do_processo_de_viagem, nome_do_orgao_superior, nome, ano, valor_total_viagem,
    (valor_total_viagem - avg(valor_total_viagem) OVER agency)
        / stddev_samp(valor_total_viagem) OVER agency AS z_score
FROM measured_trips
WHERE nome_do_orgao_superior IS NOT NULL
WINDOW agency AS (PARTITION BY nome_do_orgao_superior)
QUALIFY stddev_samp(valor_total_viagem) OVER agency > 1e-9 AND abs(z_score) > 3
