SELECT produto_id, data_venda, total::DOUBLE AS day_total,
       (sum(total) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS total_7d,
       (sum(total) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS total_28d,
       (sum(total) OVER in_month)::DOUBLE AS month_to_date
FROM (
    SELECT produto_id, data_venda, sum(valor) AS total
    FROM vendas
    WHERE produto_id IS NOT NULL AND data_venda IS NOT NULL AND valor IS NOT NULL
    GROUP BY 1, 2
)
WINDOW by_day AS (PARTITION BY produto_id ORDER BY data_venda),
       in_month AS (PARTITION BY produto_id, date_trunc('month', data_venda) ORDER BY data_venda)
