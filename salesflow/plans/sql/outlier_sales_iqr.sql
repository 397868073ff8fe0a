WITH sales AS (SELECT * FROM vendas)
SELECT venda_id, cliente_id, produto_id, valor::DOUBLE AS valor, data_venda, fence::DOUBLE AS fence
FROM sales JOIN ({{shared/fence}}) ON valor > fence
