WITH declared AS (
    SELECT identificador_do_processo_de_viagem AS id, count(*) AS trips,
        round(sum(valor_total_viagem), 2) AS declared_total,
        round(coalesce(sum(valor_passagens), 0), 2) AS declared_tickets
    FROM measured_trips GROUP BY ALL
),
paid AS (
    SELECT identificador_do_processo_de_viagem AS id,
        round(coalesce(sum(valor), 0), 2) AS paid_total
    FROM silver_payments GROUP BY ALL
),
ticketed AS (
    SELECT identificador_do_processo_de_viagem AS id,
        round(coalesce(sum(valor_da_passagem), 0), 2) AS ticket_total
    FROM silver_tickets GROUP BY ALL
),
traveled AS (
    SELECT identificador_do_processo_de_viagem AS id, count(*) AS legs FROM silver_legs GROUP BY ALL
)
SELECT id AS identificador_do_processo_de_viagem,
    coalesce(trips, 0) AS trip_rows, coalesce(legs, 0) AS leg_count,
    declared_total, declared_tickets, paid_total, ticket_total,
    CASE
        WHEN trips IS NULL THEN 'no_trip'
        WHEN paid_total IS NULL THEN 'no_payment'
        WHEN paid_total = declared_total THEN 'match'
        WHEN paid_total > declared_total THEN 'overpaid'
        ELSE 'underpaid'
    END AS status
FROM declared FULL JOIN paid USING (id) FULL JOIN ticketed USING (id) FULL JOIN traveled USING (id)
WHERE id IS NOT NULL
