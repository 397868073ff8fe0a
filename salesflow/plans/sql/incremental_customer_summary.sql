SELECT cliente_id, {{shared/measures}},
       count(DISTINCT date_trunc('quarter', received_at)) AS loads,
       max(received_at) AS last_received_at
FROM vendas
GROUP BY 1
