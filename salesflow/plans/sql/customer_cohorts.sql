WITH sales AS (
    SELECT *, date_trunc('month', min(data_venda) OVER (PARTITION BY cliente_id)) AS first_month
    FROM vendas WHERE cliente_id IS NOT NULL AND data_venda IS NOT NULL
),
sizes AS (SELECT first_month, count(DISTINCT cliente_id) AS cohort_size FROM sales GROUP BY 1)
SELECT strftime(first_month, '%Y-%m') AS cohort,
       date_diff('month', first_month, data_venda)::INTEGER AS months_since,
       count(DISTINCT cliente_id) AS buyers, cohort_size,
       100 * buyers::DOUBLE / cohort_size AS retention_percent, sum(valor)::DOUBLE AS total_vendas
FROM sales JOIN sizes USING (first_month)
GROUP BY 1, 2, 4
