WITH loaded AS ({{shared/store_sales}}),
register AS ({{shared/store_customers}}),
alerts AS ({{quality_checks_job}})
SELECT (SELECT count(*) FROM register) AS customers_loaded,
       (SELECT count(*) FROM vendas_txt) AS lines_read,
       (SELECT count(*) FROM vendas_txt WHERE length(line_text) <> 31) AS lines_rejected,
       (SELECT count(*) FROM loaded) AS sales_loaded,
       (SELECT count(*) FROM loaded ANTI JOIN register USING (cliente_id)) AS orphan_sales,
       (SELECT count(*) FROM ({{sales_etl_csv}})) AS customer_groups,
       (SELECT count(*) FROM ({{sales_etl_parquet}})) AS product_groups,
       (SELECT count(*) FROM alerts WHERE alert = 'outlier') AS outlier_sales,
       (SELECT count(*) FROM alerts WHERE alert = 'month') AS flagged_months
