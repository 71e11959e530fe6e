SELECT identificador_do_processo_de_viagem,
    leg_number AS first_number,
    destino_cidade AS destino_principal_cidade,
    destino_uf AS destino_principal_uf,
    meio_de_transporte AS meio_de_transporte_principal,
    count(*) OVER trip AS leg_count,
    sum(numero_diarias) OVER trip AS total_diarias_trecho
FROM numbered_legs
WINDOW trip AS (PARTITION BY identificador_do_processo_de_viagem)
QUALIFY row_number() OVER (
    trip ORDER BY leg_number NULLS FIRST, destino_cidade NULLS FIRST, destino_uf NULLS FIRST,
        meio_de_transporte NULLS FIRST
) = 1
