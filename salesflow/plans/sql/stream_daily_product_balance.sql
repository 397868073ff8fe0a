SELECT data_venda, produto_id, {{shared/product_measures}}
FROM vendas
WHERE received_at::DATE - data_venda BETWEEN 0 AND 7
GROUP BY 1, 2
