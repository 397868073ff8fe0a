-- The format changes no row.
{{sales_detail_by_date}}
