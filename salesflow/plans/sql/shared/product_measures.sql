sum(valor)::DOUBLE AS total_vendas_produto,
count(venda_id) AS quantidade_vendas_produto,
{{shared/mean_ticket}} AS ticket_medio_produto
