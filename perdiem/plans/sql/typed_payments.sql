SELECT * REPLACE (
    list_filter(
        [TRY_CAST(replace(replace(valor, '.', ''), ',', '.') AS DOUBLE)],
        lambda x: isfinite(x)
    )[1] AS valor
)
FROM pagamento
