SELECT origem_uf, origem_cidade, destino_uf, destino_cidade,
    count(*) AS legs,
    count(DISTINCT identificador_do_processo_de_viagem) AS trips,
    sum(numero_diarias) AS total_diarias
FROM silver_legs
GROUP BY ALL
