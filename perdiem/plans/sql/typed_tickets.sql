SELECT * REPLACE (
    list_filter(
        [TRY_CAST(replace(replace(valor_da_passagem, '.', ''), ',', '.') AS DOUBLE)],
        lambda x: isfinite(x)
    )[1] AS valor_da_passagem,
    list_filter(
        [TRY_CAST(replace(replace(taxa_de_servico, '.', ''), ',', '.') AS DOUBLE)],
        lambda x: isfinite(x)
    )[1] AS taxa_de_servico,
    CASE WHEN regexp_full_match(data_da_emissao_compra, '\d\d/\d\d/\d{4}')
        AND data_da_emissao_compra NOT LIKE '%0000'
        THEN try_strptime(data_da_emissao_compra, '%d/%m/%Y')::DATE
    END AS data_da_emissao_compra,
    CASE WHEN regexp_full_match(hora_da_emissao_compra, '([01]\d|2[0-3]):[0-5]\d')
        THEN TRY_CAST('1970-01-01 ' || hora_da_emissao_compra || ':00' AS TIMESTAMP)
    END AS hora_da_emissao_compra
)
FROM passagem
