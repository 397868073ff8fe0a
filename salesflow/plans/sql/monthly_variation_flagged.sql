WITH sales AS (SELECT * FROM vendas)
SELECT mes, total::DOUBLE AS total_vendas, previous::DOUBLE AS total_mes_anterior,
       variacao_percentual
FROM ({{shared/monthly_series}})
WHERE flagged
