SELECT mes,
       coalesce(sum(valor) FILTER (NOT is_late), 0)::DOUBLE AS closing_total,
       count(*) FILTER (is_late) AS late_rows,
       coalesce(sum(valor) FILTER (is_late), 0)::DOUBLE AS late_total,
       coalesce(sum(valor), 0)::DOUBLE AS final_total,
       100 * late_total / nullif(closing_total, 0) AS restated_percent,
       coalesce(max(received_at::DATE - last_day(data_venda)) FILTER (is_late), 0)::INTEGER
           AS days_to_complete
FROM (
    SELECT *, strftime(data_venda, '%Y-%m') AS mes, strftime(received_at, '%Y-%m') > mes AS is_late
    FROM vendas WHERE data_venda IS NOT NULL
)
GROUP BY 1
