WITH changes AS (
    (SELECT cliente_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, nome, data_nascimento
     FROM clientes WHERE cliente_id IS NOT NULL
     QUALIFY row_number() OVER (
         PARTITION BY cliente_id ORDER BY nome NULLS LAST, data_nascimento NULLS LAST
     ) = 1)
    UNION ALL
    (SELECT cliente_id, changed_at, is_deleted, nome, data_nascimento
     FROM clientes_updates
     QUALIFY row_number() OVER (PARTITION BY cliente_id, changed_at ORDER BY update_id DESC) = 1)
),
effective AS (
    SELECT * FROM changes
    WINDOW timeline AS (PARTITION BY cliente_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER timeline
        OR nome IS DISTINCT FROM lag(nome) OVER timeline
        OR data_nascimento IS DISTINCT FROM lag(data_nascimento) OVER timeline
)
SELECT cliente_id, (count(*) FILTER (NOT is_deleted) OVER timeline)::INTEGER AS version,
       nome, data_nascimento, changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM effective
WINDOW timeline AS (PARTITION BY cliente_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
