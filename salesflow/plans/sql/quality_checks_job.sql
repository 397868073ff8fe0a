WITH sales AS ({{shared/store_sales}})
SELECT 'outlier' AS alert, venda_id, cliente_id, valor::DOUBLE AS valor, fence::DOUBLE AS fence
FROM sales JOIN ({{shared/fence}}) ON valor > fence
UNION ALL BY NAME
SELECT 'month' AS alert, mes, total::DOUBLE AS total_vendas, previous::DOUBLE AS total_mes_anterior,
       variacao_percentual
FROM ({{shared/monthly_series}})
WHERE flagged
