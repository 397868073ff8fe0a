SELECT *,
       (100 * (total - previous))::DOUBLE / nullif(previous, 0)::DOUBLE AS variacao_percentual,
       coalesce(previous <> 0 AND 2 * abs(total - previous) > abs(previous), false) AS flagged
FROM (
    SELECT *, lag(total) OVER (ORDER BY mes) AS previous,
           lag(mes) OVER (ORDER BY mes) AS previous_mes
    FROM (
        SELECT strftime(data_venda, '%Y-%m') AS mes, sum(valor) AS total
        FROM sales WHERE data_venda IS NOT NULL GROUP BY 1
    )
)
