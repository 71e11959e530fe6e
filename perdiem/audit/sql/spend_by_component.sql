UNPIVOT (
    SELECT nome_do_orgao_superior, ano,
        coalesce(sum(valor_diarias), 0) AS diarias,
        coalesce(sum(valor_passagens), 0) AS passagens,
        coalesce(sum(valor_outros_gastos), 0) AS outros_gastos,
        0 - coalesce(sum(valor_devolucao), 0) AS devolucao
    FROM measured_trips
    GROUP BY ALL
) ON diarias, passagens, outros_gastos, devolucao INTO NAME component VALUE amount
