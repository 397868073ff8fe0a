WITH figures AS (
    SELECT cliente_id, count(*) AS amounts, min(valor) AS low, max(valor) AS high,
           list_sort(list(valor))[(count(*) + 1) // 2] AS middle, {{shared/quartiles}}
    FROM vendas WHERE cliente_id IS NOT NULL AND valor IS NOT NULL GROUP BY 1
),
limits AS (SELECT *, CASE WHEN q1 <> q3 THEN q3 + 1.5 * (q3 - q1) END AS ceiling FROM figures)
SELECT cliente_id, amounts, low::DOUBLE AS min_valor, q1::DOUBLE AS q1,
       middle::DOUBLE AS median_valor, q3::DOUBLE AS q3, high::DOUBLE AS max_valor,
       ceiling::DOUBLE AS fence,
       (SELECT count(*) FROM vendas v WHERE v.cliente_id = l.cliente_id AND valor > ceiling)
           AS outlier_sales
FROM limits l
