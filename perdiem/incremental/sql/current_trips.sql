SELECT *
FROM trips_per_load
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY identificador_do_processo_de_viagem)
