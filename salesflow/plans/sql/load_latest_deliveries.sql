WITH sales AS ({{shared/store_sales}}),
winners AS (
    SELECT * FROM feed_files SEMI JOIN sales USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT file_name, file_id, line_no,
       venda_id, cliente_id, produto_id, valor::DOUBLE AS valor, data_venda
FROM sales JOIN winners USING (file_id)
