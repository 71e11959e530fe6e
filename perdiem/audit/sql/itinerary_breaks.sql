SELECT identificador_do_processo_de_viagem, leg_number, origem_cidade, origem_uf,
    CASE WHEN EXISTS (
        SELECT 1 FROM numbered_legs AS previous
        WHERE previous.identificador_do_processo_de_viagem = leg.identificador_do_processo_de_viagem
            AND previous.leg_number = leg.leg_number - 1
    ) THEN 'other_origin' ELSE 'missing_previous' END AS problem
FROM numbered_legs AS leg
WHERE leg_number >= 2 AND NOT EXISTS (
    SELECT 1 FROM numbered_legs AS previous
    WHERE previous.identificador_do_processo_de_viagem = leg.identificador_do_processo_de_viagem
        AND previous.leg_number = leg.leg_number - 1
        AND previous.destino_cidade IS NOT DISTINCT FROM leg.origem_cidade
        AND previous.destino_uf IS NOT DISTINCT FROM leg.origem_uf
)
