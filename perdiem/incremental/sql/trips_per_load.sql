SELECT * EXCLUDE (source_path, source_year)
FROM typed_trips
WHERE identificador_do_processo_de_viagem IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY identificador_do_processo_de_viagem, ingested_at
    ORDER BY
        numero_da_proposta_pcdp DESC NULLS LAST,
        situacao DESC NULLS LAST,
        viagem_urgente DESC NULLS LAST,
        nome_do_orgao_superior DESC NULLS LAST,
        nome_orgao_solicitante DESC NULLS LAST,
        cpf_viajante DESC NULLS LAST,
        nome DESC NULLS LAST,
        cargo DESC NULLS LAST,
        periodo_data_de_inicio DESC NULLS LAST,
        periodo_data_de_fim DESC NULLS LAST,
        motivo DESC NULLS LAST,
        valor_diarias DESC NULLS LAST,
        valor_passagens DESC NULLS LAST,
        valor_devolucao DESC NULLS LAST,
        valor_outros_gastos DESC NULLS LAST
) = 1
