WITH last_updates AS (
    SELECT cliente_id, is_deleted FROM clientes_updates
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT if(is_deleted, NULL, cliente_id) AS cliente_id, venda_id, produto_id, valor, data_venda,
       if(is_deleted, NULL, nome) AS nome,
       if(is_deleted, NULL, data_nascimento) AS data_nascimento,
       coalesce(is_deleted, false) AS erased
FROM ({{sales_with_customer}}) LEFT JOIN last_updates USING (cliente_id)
