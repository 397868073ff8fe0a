WITH winners AS (
    SELECT * FROM vendas_fixes
    QUALIFY row_number() OVER (PARTITION BY venda_id ORDER BY fixed_at DESC, fix_id DESC) = 1
)
SELECT venda_id, cliente_id, produto_id, valor, data_venda, 'kept' AS action
FROM vendas ANTI JOIN winners USING (venda_id)
UNION ALL
SELECT venda_id, cliente_id, produto_id, valor, data_venda,
       CASE WHEN venda_id IN (SELECT venda_id FROM vendas) THEN 'updated' ELSE 'inserted' END
FROM winners
WHERE NOT is_cancelled
