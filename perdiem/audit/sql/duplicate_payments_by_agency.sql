SELECT nome_do_orgao_superior, tipo_de_pagamento,
    count(*) AS rows_before,
    count(*) FILTER (copy_no > 1) AS duplicates_removed,
    coalesce(sum(valor) FILTER (copy_no > 1), 0) AS duplicate_amount
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY identificador_do_processo_de_viagem, numero_da_proposta_pcdp,
            nome_do_orgao_superior, nome_do_orgao_pagador, tipo_de_pagamento, valor
    ) AS copy_no
    FROM typed_payments
)
GROUP BY ALL
