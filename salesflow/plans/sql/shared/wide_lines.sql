WITH lengths AS (
    SELECT layout_name, max(start_pos + width - 1) AS line_length FROM layout_fields GROUP BY 1
),
judged AS (
    SELECT l.*,
           CASE WHEN line_length IS NULL THEN 'unknown_layout'
                WHEN length(line_text) <> line_length THEN 'wrong_length'
                ELSE 'ok' END AS status
    FROM vendas_wide_txt l LEFT JOIN lengths USING (layout_name)
),
cut AS (
    SELECT file_id, line_no, status, field_name, date_pattern,
           if(field_name = 'valor', decimals, 0) AS decimals,
           CASE WHEN status = 'ok' THEN substr(line_text, start_pos, width) END AS text
    FROM judged LEFT JOIN layout_fields USING (layout_name)
),
typed AS (
    SELECT *,
           {{shared/integer}} AS number,
           CASE date_pattern
               WHEN 'yyyyMMdd' THEN text[1:4] || '-' || text[5:6] || '-' || text[7:]
               WHEN 'ddMMyyyy' THEN text[5:] || '-' || text[3:4] || '-' || text[1:2]
               ELSE text END AS iso
    FROM cut
)
SELECT file_id, line_no, status,
       max(number) FILTER (field_name = 'venda_id') AS venda_id,
       max(number) FILTER (field_name = 'cliente_id') AS cliente_id,
       max(number) FILTER (field_name = 'produto_id') AS produto_id,
       max(number * pow(10, -decimals)::DECIMAL(10, 9)) FILTER (field_name = 'valor') AS valor,
       max({{shared/iso_date}}) FILTER (field_name = 'data_venda') AS data_venda
FROM typed
GROUP BY 1, 2, 3
