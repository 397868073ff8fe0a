WITH sales AS (
    SELECT *, (SELECT count(*) FROM clientes c WHERE c.cliente_id = v.cliente_id) AS listings
    FROM vendas v
),
months AS (
    SELECT strftime(data_venda, '%Y-%m') AS mes, count(*) AS sale_rows,
           coalesce(sum(valor), 0) AS products,
           coalesce(sum(valor * greatest(listings, 1)), 0) AS customers,
           coalesce(sum(valor) FILTER (listings = 0), 0) AS orphans,
           coalesce(sum(valor) FILTER (listings > 0), 0) AS known
    FROM sales GROUP BY 1
)
SELECT mes, sale_rows, products::DOUBLE AS product_total, customers::DOUBLE AS customer_total,
       orphans::DOUBLE AS orphan_total, known::DOUBLE AS matched_total,
       (customers - products)::DOUBLE AS excess_total, customers = products AS balanced
FROM months
