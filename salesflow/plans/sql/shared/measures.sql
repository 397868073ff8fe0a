round(sum(valor), 2)::DOUBLE AS total_vendas,
count(venda_id) AS quantidade_vendas,
{{shared/mean_ticket}} AS ticket_medio
