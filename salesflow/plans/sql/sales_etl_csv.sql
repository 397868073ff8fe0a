SELECT s.cliente_id, nome, {{shared/measures}}
FROM ({{shared/store_sales}}) s
LEFT JOIN ({{shared/store_customers}}) c ON s.cliente_id = c.cliente_id
GROUP BY 1, 2
