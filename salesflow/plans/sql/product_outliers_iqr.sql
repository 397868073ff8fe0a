WITH fences AS (
    SELECT produto_id, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT produto_id, {{shared/quartiles}} FROM vendas WHERE valor IS NOT NULL GROUP BY 1)
    WHERE q1 <> q3
)
SELECT venda_id, cliente_id, produto_id, valor::DOUBLE AS valor, data_venda,
       CASE WHEN valor > high THEN 'high' ELSE 'low' END AS side,
       (CASE WHEN valor > high THEN high ELSE low END)::DOUBLE AS fence
FROM vendas JOIN fences USING (produto_id)
WHERE valor NOT BETWEEN low AND high
