SELECT cliente_id, total::DOUBLE AS total_vendas, row_number() OVER ranking AS place,
       (sum(total) OVER ranking)::DOUBLE AS running_total,
       100 * running_total / nullif(sum(total) OVER (), 0)::DOUBLE AS running_percent
FROM (
    SELECT cliente_id, sum(valor) AS total
    FROM vendas WHERE cliente_id IS NOT NULL AND valor IS NOT NULL GROUP BY 1
)
WINDOW ranking AS (ORDER BY total DESC, cliente_id)
