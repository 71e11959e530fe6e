SELECT CASE viagem_urgente WHEN true THEN 'Urgent' WHEN false THEN 'Regular' END AS label,
    gasto_medio
FROM gold_urgent_vs_regular
