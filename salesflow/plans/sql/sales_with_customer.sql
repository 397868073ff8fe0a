SELECT cliente_id, venda_id, produto_id, valor::DOUBLE AS valor, data_venda, nome, data_nascimento
FROM vendas LEFT JOIN clientes USING (cliente_id)
