WITH restated AS (
    SELECT produto_id, sum(valor) AS total, {{shared/product_measures}}
    FROM ({{shared/fixed_sales}}) GROUP BY 1
),
original AS (
    SELECT produto_id, sum(valor) AS total, count(venda_id) AS quantity FROM vendas GROUP BY 1
)
SELECT coalesce(r.produto_id, o.produto_id) AS produto_id, total_vendas_produto,
       coalesce(r.quantidade_vendas_produto, 0) AS quantidade_vendas_produto, ticket_medio_produto,
       (coalesce(r.total, 0) - coalesce(o.total, 0))::DOUBLE AS total_change,
       coalesce(r.quantidade_vendas_produto, 0) - coalesce(o.quantity, 0) AS quantity_change
FROM restated r FULL JOIN original o ON r.produto_id IS NOT DISTINCT FROM o.produto_id
