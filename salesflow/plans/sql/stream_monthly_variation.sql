WITH sales AS ({{shared/store_sales}})
SELECT mes, total::DOUBLE AS total_vendas, variacao_percentual, flagged
FROM ({{shared/monthly_series}})
