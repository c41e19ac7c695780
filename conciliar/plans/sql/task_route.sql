-- Task of each actionable feed row.
SELECT fetched_at, feed_pos, id, 'fatura_' || situacao_pagamento AS tarefa
FROM invoice_feed
WHERE nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
  AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
  AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado')
