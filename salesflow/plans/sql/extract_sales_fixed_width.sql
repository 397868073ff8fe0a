SELECT venda_id, cliente_id, produto_id, valor::DOUBLE AS valor, data_venda
FROM ({{shared/store_sales}})
