WITH periods AS (
    SELECT unnest(['day', 'month', 'year']) AS grain, unnest([iso, iso[1:7], iso[1:4]]) AS period,
           o_totalprice
    FROM (SELECT strftime(o_orderdate, '%Y-%m-%d') AS iso, o_totalprice FROM orders)
    WHERE iso IS NOT NULL AND isfinite(o_totalprice)
),
series AS (
    SELECT grain, period, sum(o_totalprice) AS total_vendas,
           lag(sum(o_totalprice)) OVER (PARTITION BY grain ORDER BY period) AS previous
    FROM periods GROUP BY 1, 2
)
SELECT grain, period, total_vendas,
       100 * (total_vendas - previous) / nullif(previous, 0) AS variacao_percentual,
       coalesce(abs(variacao_percentual) > 10, false) AS flagged
FROM series
