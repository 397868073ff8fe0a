WITH sales AS (SELECT * FROM vendas),
judged AS (SELECT *, coalesce(valor > ({{shared/fence}}), false) AS is_held FROM sales)
SELECT produto_id, {{shared/product_measures}},
       count(held) AS held_rows, coalesce(sum(held), 0)::DOUBLE AS held_total
FROM (
    SELECT produto_id, venda_id, valor, NULL AS held FROM judged WHERE NOT is_held
    UNION ALL
    SELECT produto_id, NULL, NULL, valor FROM judged WHERE is_held
)
GROUP BY 1
