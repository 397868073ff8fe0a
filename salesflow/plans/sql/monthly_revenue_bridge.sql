WITH sales AS (SELECT * FROM vendas WHERE valor IS NOT NULL),
products AS (
    SELECT mes, previous_mes,
           count_if(is_later)::HUGEINT AS sold, count_if(NOT is_later)::HUGEINT AS sold_before,
           sum(if(is_later, cents, -cents)) AS change, sum(if(is_later, 0, cents)) AS earlier
    FROM (
        SELECT *, (valor * 100)::BIGINT AS cents, strftime(data_venda, '%Y-%m') = mes AS is_later
        FROM ({{shared/monthly_series}})
        JOIN sales ON strftime(data_venda, '%Y-%m') IN (mes, previous_mes)
        WHERE previous_mes IS NOT NULL
    )
    GROUP BY mes, previous_mes, produto_id
),
effects AS (
    SELECT *, sold > 0 AND sold_before > 0 AS in_both, earlier * (sold - sold_before) AS moved,
           sign(moved) * ((2 * abs(moved) + sold_before) // nullif(2 * sold_before, 0)) AS by_volume
    FROM products
)
SELECT mes, previous_mes,
       sum(change) / 100 AS total_change,
       sum(if(in_both, by_volume, 0)) / 100 AS volume_effect,
       sum(if(in_both, change - by_volume, 0)) / 100 AS ticket_effect,
       sum(if(sold_before = 0, change, 0)) / 100 AS new_products,
       sum(if(sold = 0, change, 0)) / 100 AS lost_products
FROM effects
GROUP BY 1, 2
