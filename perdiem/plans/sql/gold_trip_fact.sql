SELECT trips.*, legs.* EXCLUDE (id)
FROM measured_trips AS trips
LEFT JOIN (
    SELECT identificador_do_processo_de_viagem AS id,
        destino_cidade AS destino_principal_cidade,
        destino_uf AS destino_principal_uf,
        meio_de_transporte AS meio_de_transporte_principal,
        sum(numero_diarias) OVER (PARTITION BY id) AS total_diarias_trecho
    FROM silver_legs
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY sequencia_trecho NULLS FIRST, destino_cidade NULLS FIRST, destino_uf NULLS FIRST,
            meio_de_transporte NULLS FIRST
    ) = 1
) AS legs ON legs.id = trips.identificador_do_processo_de_viagem
