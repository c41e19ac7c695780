-- Per fetch and document: entries, units, statuses; plus a total line per fetch.
WITH entries AS (
  SELECT fetched_at, regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') || '.json' AS arquivo,
         regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS nova_uc,
         feed_pos, id, cnpj_geradora, data_vencimento, data_referencia, valor, situacao_pagamento,
         'fatura_' || situacao_pagamento AS tarefa
  FROM invoice_feed WHERE nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
    AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
    AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado')
),
per_doc AS (
  SELECT fetched_at, arquivo, count(*) AS faturas, count(DISTINCT nova_uc) AS ucs,
         array_to_string(list_sort(list(DISTINCT situacao_pagamento)), ', ') AS situacoes
  FROM entries GROUP BY fetched_at, arquivo
)
SELECT fetched_at, arquivo, faturas, ucs, situacoes, CAST(NULL AS BIGINT) AS documentos FROM per_doc
UNION ALL
SELECT fetched_at, NULL, CAST(sum(faturas) AS BIGINT), CAST(sum(ucs) AS BIGINT), NULL, count(*) FROM per_doc GROUP BY fetched_at
