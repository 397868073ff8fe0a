WITH totals AS (
    SELECT date_trunc('month', data_venda) AS first_day, produto_id, sum(valor) AS total
    FROM vendas
    WHERE produto_id IS NOT NULL AND valor IS NOT NULL AND data_venda IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY total DESC, produto_id) AS place,
           sum(total) OVER (PARTITION BY first_day) AS revenue
    FROM totals
)
SELECT strftime(r.first_day, '%Y-%m') AS mes, r.place, r.produto_id,
       r.total::DOUBLE AS total_vendas,
       100 * r.total::DOUBLE / nullif(r.revenue, 0)::DOUBLE AS share_percent,
       p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.produto_id = r.produto_id AND p.first_day + INTERVAL 1 MONTH = r.first_day
WHERE r.place <= 10
