SELECT venda_id, cliente_id, produto_id, valor::DOUBLE AS valor, data_venda,
       CASE WHEN cliente_id IS NULL THEN 'no_id' ELSE 'unknown_id' END AS reason
FROM vendas ANTI JOIN clientes USING (cliente_id)
