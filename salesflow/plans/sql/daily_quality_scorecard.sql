WITH sales AS (
    SELECT *, received_at::DATE AS received_on,
           count(venda_id) OVER (PARTITION BY venda_id) AS copies,
           EXISTS (SELECT 1 FROM clientes c WHERE c.cliente_id = v.cliente_id) AS is_known
    FROM vendas v
)
SELECT received_on, count(*) AS sale_rows,
       count(*) FILTER (
           venda_id IS NULL OR cliente_id IS NULL OR produto_id IS NULL OR valor IS NULL
           OR data_venda IS NULL
       ) AS incomplete_rows,
       count(*) FILTER (NOT is_known) AS orphan_rows,
       count(*) FILTER (copies > 1) AS repeated_rows,
       count(*) FILTER (valor < 0) AS refund_rows,
       count(*) FILTER (received_on - data_venda > 7) AS late_rows,
       count(*) FILTER (data_venda > received_on) AS future_rows,
       count(*) FILTER (valor > ({{shared/fence}})) AS outlier_rows
FROM sales
GROUP BY 1
