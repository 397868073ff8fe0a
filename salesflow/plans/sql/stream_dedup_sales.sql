WITH sales AS (
    SELECT venda_id, cliente_id, produto_id, valor::DOUBLE AS valor, data_venda FROM vendas
)
SELECT DISTINCT * FROM sales WHERE venda_id IS NOT NULL
UNION ALL
SELECT * FROM sales WHERE venda_id IS NULL
