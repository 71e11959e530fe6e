WITH prices AS (
    SELECT meio_de_transporte,
        [meio_de_transporte, origem_uf, origem_cidade, destino_uf, destino_cidade] AS route,
        year(data_da_emissao_compra)::INT AS purchase_year,
        count(*) AS bought, geomean(valor_da_passagem) AS fare
    FROM silver_tickets
    WHERE valor_da_passagem > 0 AND origem_cidade IS NOT NULL AND destino_cidade IS NOT NULL
        AND data_da_emissao_compra IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT this.meio_de_transporte, this.purchase_year, sum(this.bought)::BIGINT AS tickets,
        count(previous.fare) AS matched_routes,
        exp(
            sum(ln(this.fare / previous.fare) * (this.bought + previous.bought))
            / sum(this.bought + previous.bought)
        ) AS price_ratio
    FROM prices AS this
    LEFT JOIN prices AS previous
        ON previous.route IS NOT DISTINCT FROM this.route
        AND previous.purchase_year = this.purchase_year - 1
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER so_far AS price_index
FROM links
WINDOW so_far AS (PARTITION BY meio_de_transporte ORDER BY purchase_year)
