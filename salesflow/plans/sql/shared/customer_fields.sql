-- The customers in `csv_lines`, with their fields as text.
SELECT file_id, line_no, line_text, fields,
       {{shared/integer}} AS cliente_id,
       fields[2] AS nome,
       {{shared/iso_date}} AS data_nascimento
FROM (
    SELECT *, fields[1] AS text, fields[3] AS iso
    FROM (
        SELECT *,
               list_transform(
                   regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
                   lambda field: nullif(
                       CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"')
                            ELSE field END,
                       ''
                   )
               ) AS fields
        FROM csv_lines
        WHERE line_no > 1 AND trim(line_text, ' ') <> ''
    )
)
