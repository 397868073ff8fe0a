WITH births AS (
    SELECT cliente_id, min(data_nascimento) AS born
    FROM clientes WHERE data_nascimento <> DATE '1900-01-01' GROUP BY 1
)
SELECT CASE WHEN born <= data_venda THEN
           (strftime(data_venda, '%Y%m%d')::INTEGER - strftime(born, '%Y%m%d')::INTEGER)
               // 100000 * 10
       END AS age_band,
       {{shared/measures}},
       count(DISTINCT cliente_id) AS buyers
FROM vendas LEFT JOIN births USING (cliente_id)
GROUP BY 1
