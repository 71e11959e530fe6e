SELECT nome_do_orgao_superior, avg(duracao_dias) AS duracao_media_dias, count(*) AS qtd_viagens
FROM measured_trips
GROUP BY ALL
