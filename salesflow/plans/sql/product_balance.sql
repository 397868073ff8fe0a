SELECT produto_id, {{shared/product_measures}}
FROM vendas
GROUP BY 1
