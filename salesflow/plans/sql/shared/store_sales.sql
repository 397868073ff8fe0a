SELECT * FROM (WITH lines AS (SELECT * FROM vendas_txt) {{shared/store_fields}})
