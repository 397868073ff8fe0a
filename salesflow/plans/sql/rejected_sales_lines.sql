SELECT file_id, line_no, line_text,
       CASE WHEN line_text = '' THEN 'blank' ELSE 'wrong_length' END AS reason, false AS kept
FROM vendas_txt
WHERE length(line_text) <> 31
UNION ALL
SELECT file_id, line_no, line_text,
       concat_ws(',',
           CASE WHEN venda_id IS NULL THEN 'bad_venda_id' END,
           CASE WHEN cliente_id IS NULL THEN 'bad_cliente_id' END,
           CASE WHEN produto_id IS NULL THEN 'bad_produto_id' END,
           CASE WHEN valor IS NULL THEN 'bad_valor' END,
           CASE WHEN data_venda IS NULL THEN 'bad_data_venda' END
       ) AS reason,
       true
FROM ({{shared/store_sales}})
WHERE reason <> ''
