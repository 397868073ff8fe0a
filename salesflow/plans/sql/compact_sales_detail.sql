-- A small load writes one file for each of its dates.
SELECT data_venda, count(*) AS detail_rows, count(nome) AS named_rows,
       sum(valor)::DOUBLE AS total_vendas,
       count(DISTINCT date_trunc('month', received_at)) AS files_before,
       ceil(count(*) / 1000000)::BIGINT AS files_after
FROM vendas LEFT JOIN clientes USING (cliente_id)
GROUP BY 1
