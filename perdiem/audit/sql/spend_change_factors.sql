WITH yearly AS (
    SELECT nome_do_orgao_superior, ano, count(*) AS trips, avg(duracao_dias + 1) AS trip_days,
        sum(valor_total_viagem) AS spend, spend / sum(duracao_dias + 1) AS day_cost
    FROM measured_trips
    WHERE duracao_dias >= 0
    GROUP BY nome_do_orgao_superior, ano
)
SELECT this.nome_do_orgao_superior, this.ano,
    this.spend - previous.spend AS spend_change,
    (this.trips - previous.trips) * previous.trip_days * previous.day_cost AS from_trip_count,
    this.trips * (this.trip_days - previous.trip_days) * previous.day_cost AS from_trip_length,
    this.trips * this.trip_days * (this.day_cost - previous.day_cost) AS from_cost_per_day
FROM yearly AS this
JOIN yearly AS previous
    ON previous.nome_do_orgao_superior IS NOT DISTINCT FROM this.nome_do_orgao_superior
    AND previous.ano = this.ano - 1
