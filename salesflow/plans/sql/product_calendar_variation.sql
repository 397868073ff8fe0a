WITH totals AS (
    SELECT produto_id, date_trunc('month', data_venda) AS first_day, sum(valor) AS total
    FROM vendas WHERE produto_id IS NOT NULL AND data_venda IS NOT NULL GROUP BY 1, 2
)
SELECT t.produto_id, strftime(t.first_day, '%Y-%m') AS mes, t.total::DOUBLE AS total_vendas,
       (date_diff('month', lag(t.first_day) OVER series, t.first_day) - 1)::INTEGER AS gap_months,
       p.total::DOUBLE AS total_mes_anterior,
       (100 * (t.total - p.total))::DOUBLE / nullif(p.total, 0)::DOUBLE AS variacao_percentual,
       coalesce(p.total <> 0 AND 2 * abs(t.total - p.total) > abs(p.total), false) AS flagged
FROM totals t
LEFT JOIN totals p ON p.produto_id = t.produto_id AND p.first_day + INTERVAL 1 MONTH = t.first_day
WINDOW series AS (PARTITION BY t.produto_id ORDER BY t.first_day)
