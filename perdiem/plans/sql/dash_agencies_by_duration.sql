SELECT row_number() OVER (
        ORDER BY duracao_media_dias DESC NULLS LAST, nome_do_orgao_superior NULLS FIRST
    )::INT AS position,
    nome_do_orgao_superior, duracao_media_dias
FROM gold_agency_duration
QUALIFY position <= 20
