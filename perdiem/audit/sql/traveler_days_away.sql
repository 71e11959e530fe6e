WITH away AS (
    SELECT DISTINCT cpf_viajante, nome,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM traveler_periods
),
spells AS (
    SELECT cpf_viajante, nome, year(day)::INT AS ano,
        day - row_number() OVER (PARTITION BY cpf_viajante, nome ORDER BY day)::INT AS spell
    FROM away
)
SELECT cpf_viajante, nome, ano, sum(days)::INT AS days_away, max(days)::INT AS longest_spell
FROM (SELECT *, count(*) AS days FROM spells GROUP BY ALL)
GROUP BY ALL
