SELECT s.cliente_id, venda_id, produto_id, valor::DOUBLE AS valor, data_venda, nome, data_nascimento
FROM ({{shared/store_sales}}) s
LEFT JOIN ({{shared/store_customers}}) c ON s.cliente_id = c.cliente_id
