-- Worklist entries with their 0-based place in the fetch's unit list.
WITH entries AS (
  SELECT fetched_at, regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') || '.json' AS arquivo,
         regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS nova_uc,
         feed_pos, id, cnpj_geradora, data_vencimento, data_referencia, valor, situacao_pagamento,
         'fatura_' || situacao_pagamento AS tarefa
  FROM invoice_feed WHERE nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
    AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
    AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado')
)
SELECT fetched_at, arquivo, nova_uc, feed_pos, id, cnpj_geradora, data_vencimento, data_referencia, valor,
       situacao_pagamento, tarefa,
       row_number() OVER (PARTITION BY fetched_at, arquivo, nova_uc ORDER BY feed_pos) - 1 AS pos
FROM entries
