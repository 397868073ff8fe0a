SELECT data_venda, produto_id, {{shared/product_measures}}
FROM ({{shared/store_sales}})
GROUP BY 1, 2
