WITH csv_lines AS (SELECT * FROM clientes_wide_csv)
SELECT s.cliente_id, nome, {{shared/measures}}
FROM ({{shared/wide_lines}}) s
LEFT JOIN ({{shared/customer_fields}}) c ON s.cliente_id = c.cliente_id
WHERE status = 'ok'
GROUP BY 1, 2
