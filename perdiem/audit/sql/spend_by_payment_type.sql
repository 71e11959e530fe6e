SELECT nome_do_orgao_superior, year(first_day)::INT AS ano, tipo_de_pagamento,
    count(*) AS payments,
    coalesce(sum(valor), 0) AS paid_total
FROM silver_payments
LEFT JOIN trip_starts USING (identificador_do_processo_de_viagem)
GROUP BY ALL
