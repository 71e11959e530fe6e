-- The ingested trips without ingested_at, which is the time of the run.
SELECT
    field['identificador_do_processo_de_viagem'] AS identificador_do_processo_de_viagem,
    field['numero_da_proposta_pcdp'] AS numero_da_proposta_pcdp,
    field['situacao'] AS situacao,
    field['viagem_urgente'] AS viagem_urgente,
    field['nome_do_orgao_superior'] AS nome_do_orgao_superior,
    field['nome_orgao_solicitante'] AS nome_orgao_solicitante,
    field['cpf_viajante'] AS cpf_viajante,
    field['nome'] AS nome,
    field['cargo'] AS cargo,
    field['periodo_data_de_inicio'] AS periodo_data_de_inicio,
    field['periodo_data_de_fim'] AS periodo_data_de_fim,
    field['motivo'] AS motivo,
    field['valor_diarias'] AS valor_diarias,
    field['valor_passagens'] AS valor_passagens,
    field['valor_devolucao'] AS valor_devolucao,
    field['valor_outros_gastos'] AS valor_outros_gastos,
    field['observacao'] AS observacao,
    source_path, source_year
FROM loaded_lines
WHERE table_name = 'viagem'
