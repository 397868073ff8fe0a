WITH repeated AS (
    SELECT cliente_id, count(*) AS register_rows,
           count(DISTINCT nome) + max((nome IS NULL)::BIGINT) AS distinct_names,
           count(DISTINCT data_nascimento) + max((data_nascimento IS NULL)::BIGINT)
               AS distinct_birth_dates
    FROM clientes WHERE cliente_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
)
SELECT r.*, count(v.cliente_id) AS sale_rows,
       (coalesce(sum(valor), 0) * (register_rows - 1))::DOUBLE AS excess_total
FROM repeated r LEFT JOIN vendas v ON v.cliente_id = r.cliente_id
GROUP BY 1, 2, 3, 4
