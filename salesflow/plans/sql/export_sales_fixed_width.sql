SELECT line_text
FROM (
    SELECT coalesce(printf('%012d', venda_id), repeat(' ', 12))
        || coalesce(printf('%012d', cliente_id), repeat(' ', 12))
        || coalesce(printf('%010d', produto_id), repeat(' ', 10))
        || coalesce(printf('%010d', (valor * 100)::BIGINT), repeat(' ', 10))
        || coalesce(strftime(data_venda, '%Y%m%d'), repeat(' ', 8)) AS line_text
    FROM vendas
)
WHERE length(line_text) = 52
