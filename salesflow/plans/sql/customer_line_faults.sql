WITH csv_lines AS (SELECT * FROM clientes_wide_csv),
faults AS (
    SELECT file_id, line_no,
           unnest([
               CASE WHEN len(fields) <> 3 THEN 'field_count' END,
               CASE WHEN cliente_id IS NULL THEN 'bad_cliente_id' END,
               CASE WHEN nome IS NULL THEN 'missing_nome' END,
               CASE WHEN fields[3] IS NOT NULL AND data_nascimento IS NULL
                    THEN 'bad_data_nascimento' END
           ]) AS fault,
           line_text
    FROM ({{shared/customer_fields}})
)
SELECT * FROM faults WHERE fault IS NOT NULL
UNION ALL
SELECT file_id, line_no, 'bad_header', line_text
FROM csv_lines
WHERE line_no = 1 AND line_text <> 'cliente_id,nome,data_nascimento'
