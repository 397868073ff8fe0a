SELECT mes, n AS sale_rows,
       delays[(n + 1) // 2] AS median_days,
       delays[(95 * n + 99) // 100] AS p95_days,
       delays[(99 * n + 99) // 100] AS p99_days,
       delays[n] AS max_days
FROM (
    SELECT strftime(data_venda, '%Y-%m') AS mes, count(*) AS n,
           list_sort(list((received_at::DATE - data_venda)::INTEGER)) AS delays
    FROM vendas
    WHERE data_venda IS NOT NULL
    GROUP BY 1
)
