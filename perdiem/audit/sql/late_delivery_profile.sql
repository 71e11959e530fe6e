SELECT *,
    sum(qtd_viagens) OVER (PARTITION BY ano ORDER BY years_later)
        / sum(qtd_viagens) OVER (PARTITION BY ano) AS known_share
FROM (
    SELECT ano, (year(make_timestamp(epoch_us(ingested_at))) - ano)::INT AS years_later,
        sum(valor_total_viagem) AS gasto_total, count(*) AS qtd_viagens
    FROM measured_trips
    WHERE ano IS NOT NULL
    GROUP BY ALL
)
