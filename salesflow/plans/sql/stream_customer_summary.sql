-- The stream ends with the same rows as the batch report.
{{customer_summary}}
