SELECT this.nome_do_orgao_superior, this.ano, this.gasto_total,
    previous.gasto_total AS previous_total,
    CASE WHEN previous_total >= 0.005 THEN this.gasto_total / previous_total END AS growth_factor,
    CASE WHEN sum(this.gasto_total) OVER same_year >= 0.005
        THEN this.gasto_total / sum(this.gasto_total) OVER same_year
    END AS year_share,
    rank() OVER (same_year ORDER BY round(this.gasto_total, 2) DESC)::INT AS year_rank
FROM gold_spend_by_agency_year AS this
LEFT JOIN gold_spend_by_agency_year AS previous
    ON previous.nome_do_orgao_superior IS NOT DISTINCT FROM this.nome_do_orgao_superior
    AND previous.ano = this.ano - 1
WHERE this.ano IS NOT NULL
WINDOW same_year AS (PARTITION BY this.ano)
