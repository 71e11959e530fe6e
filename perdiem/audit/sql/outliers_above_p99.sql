SELECT identificador_do_processo_de_viagem, nome_do_orgao_superior, nome, ano,
    cents / 100 AS valor_total_viagem,
    quantile_cont(cents, 0.99) OVER (PARTITION BY nome_do_orgao_superior) / 100 AS agency_p99
FROM (SELECT *, round(valor_total_viagem * 100) AS cents FROM measured_trips)
WHERE nome_do_orgao_superior IS NOT NULL
QUALIFY cents / 100 > agency_p99 + 1e-7
