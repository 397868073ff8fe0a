SELECT ['product_month', 'product', 'month', 'all'][grouping(produto_id, mes) + 1] AS level,
       produto_id, mes, {{shared/measures}}, count(DISTINCT cliente_id) AS buyers
FROM (SELECT *, strftime(data_venda, '%Y-%m') AS mes FROM vendas)
GROUP BY CUBE (produto_id, mes)
HAVING count(*) > 0
