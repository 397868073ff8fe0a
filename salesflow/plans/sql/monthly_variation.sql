WITH sales AS (SELECT * FROM vendas)
SELECT mes, total::DOUBLE AS total_vendas, variacao_percentual, flagged
FROM ({{shared/monthly_series}})
