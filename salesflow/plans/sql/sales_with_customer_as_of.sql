WITH sales AS (SELECT *, row_number() OVER () AS sale_row FROM vendas),
register AS (SELECT cliente_id, min(nome) AS nome FROM clientes GROUP BY 1)
SELECT venda_id, s.cliente_id, produto_id, valor::DOUBLE AS valor, data_venda,
       CASE WHEN update_id IS NULL THEN r.nome WHEN NOT is_deleted THEN u.nome END AS nome,
       CASE WHEN is_deleted THEN 'deleted'
            WHEN NOT is_deleted THEN 'update'
            WHEN r.cliente_id IS NOT NULL THEN 'register'
            ELSE 'unknown' END AS origin
FROM sales s
LEFT JOIN register r ON r.cliente_id = s.cliente_id
LEFT JOIN clientes_updates u ON u.cliente_id = s.cliente_id AND changed_at::DATE <= data_venda
QUALIFY row_number() OVER (PARTITION BY sale_row ORDER BY changed_at DESC, update_id DESC) = 1
