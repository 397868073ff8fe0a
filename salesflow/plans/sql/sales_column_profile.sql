WITH counts AS (
    SELECT column_name, value, number, count(*) AS n
    FROM (
        SELECT unnest(['venda_id', 'cliente_id', 'produto_id', 'valor', 'data_venda'])
                   AS column_name,
               unnest([venda_id::TEXT, cliente_id::TEXT, produto_id::TEXT, valor::TEXT,
                       data_venda::TEXT]) AS value,
               unnest([venda_id, cliente_id, produto_id, (valor * 100)::BIGINT,
                       data_venda - DATE '1970-01-01']) AS number
        FROM vendas
    )
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS filled_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) AS distinct_values,
       arg_min(value, number) AS min_value,
       arg_max(value, number) AS max_value,
       first(value ORDER BY value IS NULL, n DESC, number) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_rows
FROM unnest(['venda_id', 'cliente_id', 'produto_id', 'valor', 'data_venda']) AS names(column_name)
LEFT JOIN counts USING (column_name)
GROUP BY 1
