WITH history AS (
    SELECT produto_id, date_trunc('month', received_at) + INTERVAL 1 MONTH AS judged_month,
           {{shared/quartiles}}
    FROM vendas WHERE valor IS NOT NULL GROUP BY 1, 2
)
SELECT venda_id, cliente_id, v.produto_id, valor::DOUBLE AS valor, data_venda, received_at,
       (q3 + 1.5 * (q3 - q1))::DOUBLE AS fence
FROM vendas v
JOIN history h ON h.produto_id = v.produto_id AND judged_month = date_trunc('month', received_at)
WHERE q1 <> q3 AND valor > q3 + 1.5 * (q3 - q1)
