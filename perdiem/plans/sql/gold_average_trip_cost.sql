SELECT nome_do_orgao_superior, avg(valor_total_viagem) AS custo_medio
FROM measured_trips
GROUP BY ALL
UNION ALL
SELECT 'TODOS OS ÓRGÃOS', avg(valor_total_viagem) FROM measured_trips
