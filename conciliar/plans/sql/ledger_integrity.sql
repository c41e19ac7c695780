-- Per generator: ids in the current feed, in the ledger, in both, on one side only.
WITH current_feed AS (
  SELECT id, regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS nova_uc,
         cnpj_geradora, regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen,
         data_vencimento, data_referencia, valor, situacao_pagamento, 'fatura_' || situacao_pagamento AS tarefa
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_pos ASC) AS rn
        FROM invoice_feed WHERE id IS NOT NULL)
  WHERE rn = 1 AND nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
    AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
    AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado')
    AND data_referencia IS NOT NULL
),
j AS (
  SELECT coalesce(c.gen, regexp_replace(l.cnpj_geradora, '[^0-9]', '', 'g')) AS gen,
         c.id IS NOT NULL AS f, l.id IS NOT NULL AS g
  FROM current_feed c FULL OUTER JOIN ledger l ON c.id = l.id
)
SELECT gen, count(*) FILTER (WHERE f) AS no_feed, count(*) FILTER (WHERE g) AS no_ledger,
       count(*) FILTER (WHERE f AND g) AS em_ambos, count(*) FILTER (WHERE f AND NOT g) AS so_feed,
       count(*) FILTER (WHERE g AND NOT f) AS so_ledger
FROM j GROUP BY gen
