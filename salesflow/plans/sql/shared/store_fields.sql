SELECT * EXCLUDE (numbers, iso),
       numbers[1]::INTEGER AS venda_id,
       numbers[2]::INTEGER AS cliente_id,
       numbers[3]::INTEGER AS produto_id,
       (numbers[4] * 0.01)::DECIMAL(10, 2) AS valor,
       {{shared/iso_date}} AS data_venda
FROM (
    SELECT *,
           list_transform(
               [line_text[1:5], line_text[6:10], line_text[11:15], line_text[16:23]],
               lambda text: {{shared/integer}}
           ) AS numbers,
           line_text[24:27] || '-' || line_text[28:29] || '-' || line_text[30:31] AS iso
    FROM lines
    WHERE length(line_text) = 31
)
