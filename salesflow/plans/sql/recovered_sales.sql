WITH overlong AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text, '(?s).{31} +') THEN 'padded'
                WHEN [length(field) FOR field IN regexp_split_to_array(line_text, '[;,|\t]')]
                     = [5, 5, 5, 8, 8] THEN 'separated'
                WHEN length(line_text) % 31 = 0 THEN 'glued' END AS repair
    FROM vendas_txt
    WHERE length(line_text) > 31
),
pieces AS (
    SELECT file_id, line_no, repair, piece::INTEGER AS piece,
           if(repair = 'separated', regexp_replace(line_text, '[;,|\t]', '', 'g'),
              substr(line_text, 31 * piece - 30, 31)) AS line_text
    FROM (SELECT *, unnest(generate_series(1, length(line_text) // 31)) AS piece FROM overlong)
    WHERE repair IS NOT NULL
)
SELECT file_id, line_no, repair, piece,
       venda_id, cliente_id, produto_id, valor::DOUBLE AS valor, data_venda
FROM (WITH lines AS (SELECT * FROM pieces) {{shared/store_fields}})
WHERE venda_id IS NOT NULL AND cliente_id IS NOT NULL AND produto_id IS NOT NULL
  AND valor IS NOT NULL AND data_venda IS NOT NULL
