WITH registrations AS (
    SELECT * FROM clientes_updates WHERE NOT is_deleted
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY received_at, update_id) = 1
)
SELECT venda_id, s.cliente_id, produto_id, valor::DOUBLE AS valor, data_venda,
       CASE WHEN update_id IS NULL THEN 'orphan' ELSE 'resolved' END AS status, nome
FROM (SELECT * FROM vendas ANTI JOIN clientes USING (cliente_id) WHERE cliente_id IS NOT NULL) s
LEFT JOIN registrations r
    ON r.cliente_id = s.cliente_id AND r.received_at <= s.received_at + INTERVAL 168 HOURS
