SELECT nome_do_orgao_superior,
    count(*) AS qtd_viagens,
    avg(valor_total_viagem) AS mean_value,
    stddev_samp(valor_total_viagem) AS stddev_value,
    quantile_cont(valor_total_viagem, 0.5) AS p50,
    quantile_cont(valor_total_viagem, 0.9) AS p90,
    quantile_cont(valor_total_viagem, 0.99) AS p99
FROM measured_trips
GROUP BY ALL
