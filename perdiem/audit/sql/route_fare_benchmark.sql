SELECT * EXCLUDE (fares),
    list_sum([greatest(fare - median_fare, 0) FOR fare IN fares]) AS excess_over_median
FROM (
    SELECT meio_de_transporte, origem_uf, origem_cidade, destino_uf, destino_cidade,
        year(data_da_emissao_compra)::INT AS purchase_year,
        count(*) AS tickets,
        median(valor_da_passagem) AS median_fare,
        list(valor_da_passagem) AS fares
    FROM silver_tickets
    WHERE valor_da_passagem > 0 AND origem_cidade IS NOT NULL AND destino_cidade IS NOT NULL
    GROUP BY ALL
)
