WITH sales AS (SELECT * FROM vendas),
totals AS (
    SELECT mes, produto_id, previous_mes, previous,
           coalesce(sum(valor) FILTER (strftime(data_venda, '%Y-%m') = mes), 0) AS later,
           coalesce(sum(valor) FILTER (strftime(data_venda, '%Y-%m') <> mes), 0) AS earlier
    FROM ({{shared/monthly_series}})
    JOIN sales ON strftime(data_venda, '%Y-%m') IN (mes, previous_mes)
    WHERE flagged
    GROUP BY 1, 2, 3, 4
)
SELECT mes, produto_id, previous_mes, later::DOUBLE AS total_vendas,
       earlier::DOUBLE AS total_mes_anterior, (later - earlier)::DOUBLE AS total_change,
       100 * total_change / previous::DOUBLE AS contribution_points
FROM totals
