SELECT cliente_id, nome, {{shared/measures}}
FROM vendas LEFT JOIN clientes USING (cliente_id)
GROUP BY 1, 2
