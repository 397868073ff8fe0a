WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cliente_id, data_venda, received_at) AS checkout,
           produto_id
    FROM vendas
    WHERE cliente_id IS NOT NULL AND produto_id IS NOT NULL AND data_venda IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY produto_id) AS checkouts FROM items)
SELECT a.produto_id AS produto_a, b.produto_id AS produto_b, count(*) AS together,
       a.checkouts AS checkouts_a, b.checkouts AS checkouts_b,
       together::DOUBLE * (SELECT max(checkout) FROM items) / (a.checkouts * b.checkouts) AS lift
FROM counted a JOIN counted b ON a.checkout = b.checkout AND a.produto_id < b.produto_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
