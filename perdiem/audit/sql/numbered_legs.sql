SELECT *,
    CASE WHEN regexp_full_match(sequencia_trecho, ' *\d{1,9} *') THEN sequencia_trecho::INT END
        AS leg_number
FROM silver_legs
WHERE identificador_do_processo_de_viagem IS NOT NULL
