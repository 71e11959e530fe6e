WITH valid AS (
    SELECT nome_do_orgao_superior AS agency, year(periodo_data_de_inicio) AS start_year,
        coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0)
            + coalesce(valor_outros_gastos, 0) - coalesce(valor_devolucao, 0) AS cost
    FROM current_trips
    UNION ALL
    SELECT nome_do_orgao_superior, ano, valor_total_viagem
    FROM measured_trips
    WHERE identificador_do_processo_de_viagem IS NULL
)
SELECT nome_do_orgao_superior, ano, qtd_viagens, count(cost) AS corrected_trips, gasto_total,
    coalesce(sum(cost), 0) AS corrected_total,
    gasto_total - corrected_total AS overstatement
FROM gold_spend_by_agency_year
LEFT JOIN valid
    ON agency IS NOT DISTINCT FROM nome_do_orgao_superior AND start_year IS NOT DISTINCT FROM ano
GROUP BY nome_do_orgao_superior, ano, qtd_viagens, gasto_total
