-- Day by day: purchases add to the credit of a customer and product, and refunds use it up.
WITH RECURSIVE days AS (
    SELECT cliente_id, produto_id, data_venda, sum(valor) AS net,
           -sum(least(valor, 0)) AS refunded,
           row_number() OVER (PARTITION BY cliente_id, produto_id ORDER BY data_venda) AS step
    FROM vendas
    WHERE cliente_id IS NOT NULL AND produto_id IS NOT NULL
      AND valor IS NOT NULL AND data_venda IS NOT NULL
    GROUP BY 1, 2, 3
),
credits AS (
    SELECT *, net AS credit FROM days WHERE step = 1
    UNION ALL
    SELECT days.*, greatest(credits.credit, 0) + days.net
    FROM credits
    JOIN days ON days.cliente_id = credits.cliente_id AND days.produto_id = credits.produto_id
             AND days.step = credits.step + 1
)
SELECT cliente_id, produto_id, data_venda,
       refunded::DOUBLE AS refunded, -credit::DOUBLE AS uncovered
FROM credits
WHERE credit < 0
