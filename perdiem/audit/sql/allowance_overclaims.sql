SELECT *, valor_diarias - least(total_diarias_trecho, duracao_dias + 1) * usual_rate AS excess
FROM (
    SELECT identificador_do_processo_de_viagem, nome_do_orgao_superior, cargo, ano, duracao_dias,
        total_diarias_trecho, valor_diarias,
        valor_diarias / total_diarias_trecho AS daily_rate,
        median(daily_rate) OVER (
            PARTITION BY cargo, ano,
                destino_principal_cidade IS NOT NULL AND destino_principal_uf IS NULL
        ) AS usual_rate
    FROM gold_trip_fact
    WHERE valor_diarias > 0 AND total_diarias_trecho > 0 AND duracao_dias >= 0 AND cargo IS NOT NULL
)
WHERE valor_diarias > 1.1 * (least(total_diarias_trecho, duracao_dias + 1) * usual_rate)
