SELECT venda_id, count(*) AS copies,
       count(DISTINCT (cliente_id, produto_id, valor, data_venda)) AS versions,
       min(valor)::DOUBLE AS min_valor, max(valor)::DOUBLE AS max_valor,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM vendas
WHERE venda_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
