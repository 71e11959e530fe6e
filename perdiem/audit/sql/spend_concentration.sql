SELECT band, count(*) AS qtd_viagens, min(value) AS min_value, max(value) AS max_value,
    sum(value) AS gasto_total,
    sum(sum(value)) OVER (ORDER BY band) / sum(sum(value)) OVER () AS cumulative_share
FROM (
    SELECT valor_total_viagem AS value,
        ceil(100 * row_number() OVER (ORDER BY value DESC) / count(*) OVER ())::INT AS band
    FROM measured_trips
    WHERE value >= 0.005
)
GROUP BY band
