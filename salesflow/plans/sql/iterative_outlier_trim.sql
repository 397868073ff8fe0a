WITH RECURSIVE passes AS (
    SELECT produto_id, 0 AS done, count(*) AS all_rows, list_sort(list(valor)) AS kept
    FROM vendas WHERE produto_id IS NOT NULL AND valor IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT produto_id, done + 1, all_rows, list_filter(kept, lambda x: x <= q3 + 1.5 * (q3 - q1))
    FROM (SELECT *, kept[(len(kept) + 3) // 4] AS q1, kept[(3 * len(kept) + 3) // 4] AS q3
          FROM passes)
    WHERE q1 <> q3 AND kept[-1] > q3 + 1.5 * (q3 - q1)
),
final AS (SELECT * FROM passes QUALIFY done = max(done) OVER (PARTITION BY produto_id))
SELECT produto_id, done AS rounds, all_rows - count(*) AS removed_rows, count(*) AS kept_rows,
       max(valor)::DOUBLE AS max_kept, {{shared/mean_ticket}} AS ticket_medio
FROM (SELECT produto_id, done, all_rows, unnest(kept) AS valor FROM final)
GROUP BY produto_id, done, all_rows
