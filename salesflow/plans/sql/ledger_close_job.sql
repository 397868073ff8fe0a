WITH settled AS (
    SELECT venda_id, cliente_id, produto_id, valor, data_venda
    FROM vendas ANTI JOIN vendas_fixes USING (venda_id)
    QUALIFY row_number() OVER (
        PARTITION BY venda_id
        ORDER BY received_at DESC, valor DESC NULLS LAST, data_venda DESC NULLS LAST,
                 cliente_id DESC NULLS LAST, produto_id DESC NULLS LAST
    ) = 1
    UNION ALL
    SELECT * EXCLUDE (action) FROM ({{shared/fixed_sales}}) WHERE action <> 'kept'
),
clean AS (SELECT * FROM settled WHERE COLUMNS(*) IS NOT NULL),
names AS (SELECT cliente_id, min(nome) AS nome FROM ({{customers_upsert}}) GROUP BY 1)
SELECT 'resumo_clientes' AS report, cliente_id AS group_id, nome, {{shared/measures}}
FROM clean LEFT JOIN names USING (cliente_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'balanco_produtos', produto_id, NULL, {{shared/measures}} FROM clean GROUP BY 1, 2
