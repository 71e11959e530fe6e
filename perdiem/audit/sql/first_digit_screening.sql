WITH agencies AS (
    SELECT nome_do_orgao_superior, list(left(valor::VARCHAR, 1)::INT) AS digits
    FROM silver_payments
    WHERE valor >= 10
    GROUP BY ALL
),
shares AS (
    SELECT nome_do_orgao_superior, len(digits) AS payments, digit,
        len(list_filter(digits, lambda d: d = digit)) / payments AS seen,
        log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM agencies)
)
SELECT nome_do_orgao_superior, payments,
    avg(abs(seen - expected)) AS mean_abs_deviation,
    sum(payments * (seen - expected) ** 2 / expected) AS chi_square,
    arg_max(digit, seen - expected)::INT AS favored_digit
FROM shares
GROUP BY ALL
