SELECT coalesce(sum(valor_total_viagem), 0) AS total_spend,
    count(*) AS total_trips,
    coalesce(avg(valor_total_viagem), 0) AS average_cost
FROM measured_trips
