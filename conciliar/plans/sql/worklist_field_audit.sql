-- Per fetch: entries missing each required field.
WITH entries AS (
  SELECT fetched_at, regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') || '.json' AS arquivo,
         regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS nova_uc,
         feed_pos, id, cnpj_geradora, data_vencimento, data_referencia, valor, situacao_pagamento,
         'fatura_' || situacao_pagamento AS tarefa
  FROM invoice_feed WHERE nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
    AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
    AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado')
)
SELECT fetched_at, campo, ausentes, entradas FROM (
  SELECT fetched_at, count(*) AS entradas,
         count(*) FILTER (WHERE id IS NULL) AS id,
         count(*) FILTER (WHERE nova_uc IS NULL OR nova_uc = '') AS nova_uc,
         count(*) FILTER (WHERE situacao_pagamento IS NULL OR situacao_pagamento = '') AS situacao_pagamento,
         count(*) FILTER (WHERE tarefa IS NULL OR tarefa = '') AS tarefa
  FROM entries GROUP BY fetched_at
) UNPIVOT (ausentes FOR campo IN (id, nova_uc, situacao_pagamento, tarefa))
