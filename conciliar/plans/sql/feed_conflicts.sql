-- Ids at two or more positions of one fetch, and whether their values differ.
SELECT fetched_at, id, count(DISTINCT feed_pos) AS posicoes,
       count(DISTINCT struct_pack(a := nova_uc, b := cnpj_geradora, c := data_vencimento,
                                  d := data_referencia, e := valor, f := situacao_pagamento)) > 1 AS divergente
FROM invoice_feed
WHERE id IS NOT NULL
GROUP BY fetched_at, id
HAVING count(DISTINCT feed_pos) >= 2
