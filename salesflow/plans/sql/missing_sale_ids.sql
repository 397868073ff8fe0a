SELECT venda_id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - venda_id - 1 AS missing_ids
FROM (SELECT venda_id, lead(venda_id) OVER (ORDER BY venda_id) AS next_id FROM vendas)
WHERE next_id - venda_id > 1
