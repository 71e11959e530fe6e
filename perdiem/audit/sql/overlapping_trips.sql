WITH periods AS (
    SELECT cpf_viajante, nome, id, min(first_day) AS first_day, max(last_day) AS last_day
    FROM traveler_periods
    GROUP BY ALL
)
SELECT cpf_viajante, nome, a.id AS trip_id_a, b.id AS trip_id_b,
    greatest(a.first_day, b.first_day) AS overlap_start,
    (least(a.last_day, b.last_day) - overlap_start + 1)::INT AS overlap_days
FROM periods AS a
JOIN periods AS b USING (cpf_viajante, nome)
WHERE a.id < b.id AND overlap_days > 0
