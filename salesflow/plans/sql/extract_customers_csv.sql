WITH csv_lines AS (SELECT * FROM clientes_wide_csv)
SELECT cliente_id, nome, data_nascimento FROM ({{shared/customer_fields}})
