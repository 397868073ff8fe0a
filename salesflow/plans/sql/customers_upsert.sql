WITH winners AS (
    SELECT * FROM clientes_updates
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT cliente_id, nome, data_nascimento, 'kept' AS action
FROM clientes ANTI JOIN winners USING (cliente_id)
UNION ALL
SELECT cliente_id, nome, data_nascimento,
       CASE WHEN cliente_id IN (SELECT cliente_id FROM clientes) THEN 'updated' ELSE 'inserted' END
FROM winners
WHERE NOT is_deleted
