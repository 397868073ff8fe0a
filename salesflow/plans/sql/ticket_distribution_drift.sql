WITH sales AS (
    SELECT strftime(data_venda, '%Y-%m') AS sold_in, valor
    FROM vendas WHERE data_venda IS NOT NULL AND valor IS NOT NULL
),
months AS (
    SELECT sold_in AS mes, lag(sold_in) OVER (ORDER BY sold_in) AS previous_mes,
           count(*) AS amounts, lag(count(*)) OVER (ORDER BY sold_in) AS previous_amounts
    FROM sales GROUP BY 1
),
gaps AS (
    SELECT months.*, valor,
           abs(sum((sold_in = mes)::INTEGER) OVER up_to * previous_amounts
               - sum((sold_in <> mes)::INTEGER) OVER up_to * amounts) AS gap
    FROM months JOIN sales ON sold_in IN (mes, previous_mes)
    WHERE previous_mes IS NOT NULL
    WINDOW up_to AS (PARTITION BY mes ORDER BY valor)
)
SELECT mes, previous_mes, amounts, previous_amounts,
       gap::DOUBLE / (amounts * previous_amounts) AS distance, valor::DOUBLE AS at_valor
FROM gaps
QUALIFY row_number() OVER (PARTITION BY mes ORDER BY gap DESC, valor) = 1
