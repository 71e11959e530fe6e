SELECT * REPLACE (
    CASE WHEN regexp_full_match(origem_data, '\d\d/\d\d/\d{4}')
        AND origem_data NOT LIKE '%0000'
        THEN try_strptime(origem_data, '%d/%m/%Y')::DATE
    END AS origem_data,
    CASE WHEN regexp_full_match(destino_data, '\d\d/\d\d/\d{4}')
        AND destino_data NOT LIKE '%0000'
        THEN try_strptime(destino_data, '%d/%m/%Y')::DATE
    END AS destino_data,
    list_filter(
        [TRY_CAST(replace(replace(numero_diarias, '.', ''), ',', '.') AS DOUBLE)],
        lambda x: isfinite(x)
    )[1] AS numero_diarias
)
FROM trecho
