-- Gate over the current feed with force off.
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
)
SELECT c.id, c.gen, c.nova_uc, l.status AS status_ledger,
       CASE WHEN l.status IS NULL THEN true WHEN l.status = 'sucesso' THEN false
            WHEN l.status = 'erro' THEN false ELSE true END AS processar
FROM current_feed c LEFT JOIN ledger l ON l.id = c.id
