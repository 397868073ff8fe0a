WITH contents AS (
    SELECT file_id, count(*) AS lines, list(line_text ORDER BY line_no) AS content
    FROM vendas_txt GROUP BY 1
),
files AS (SELECT *, min(file_id) OVER (PARTITION BY content) AS original FROM contents),
loaded AS (
    SELECT file_id, count(*) AS sales, sum(valor) AS total FROM ({{shared/store_sales}}) GROUP BY 1
)
SELECT file_id, file_name,
       coalesce(lines, 0) AS lines_read,
       coalesce(sales, 0) AS sales_loaded,
       lines_read - sales_loaded AS lines_rejected,
       total::DOUBLE AS total_vendas,
       CASE WHEN lines IS NULL THEN 'empty' WHEN sales IS NULL THEN 'no_valid_sales' ELSE 'ok' END
           AS status,
       nullif(original, file_id) AS copy_of
FROM feed_files FULL JOIN files USING (file_id) LEFT JOIN loaded USING (file_id)
