SELECT identificador_do_processo_de_viagem,
    count(*) AS versions,
    min(valor_total_viagem) AS min_value,
    max(valor_total_viagem) AS max_value,
    sum(valor_total_viagem) AS counted_value
FROM measured_trips
WHERE identificador_do_processo_de_viagem IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
