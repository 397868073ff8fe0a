SELECT data_venda, count(*) AS detail_rows, count(nome) AS named_rows,
       sum(valor)::DOUBLE AS total_vendas,
       CASE WHEN max(received_at) < TIMESTAMP '2024-12-01' THEN 'untouched'
            WHEN min(received_at) >= TIMESTAMP '2024-12-01' THEN 'added'
            ELSE 'rewritten' END AS action
FROM vendas LEFT JOIN clientes USING (cliente_id)
GROUP BY 1
