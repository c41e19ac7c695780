-- Ledger plus unseen actionable ids as a_verificar, created 2026-03-01.
WITH cand AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, feed_pos) AS rn
  FROM invoice_feed
  WHERE id IS NOT NULL AND data_referencia IS NOT NULL
    AND nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
    AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
    AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado')
)
SELECT * FROM ledger
UNION ALL
SELECT id, regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g'),
       data_referencia, cnpj_geradora, 'a_verificar', TIMESTAMP '2026-03-01 00:00:00', NULL, 0,
       NULL, NULL, NULL, NULL, NULL, NULL
FROM cand WHERE rn = 1 AND id NOT IN (SELECT id FROM ledger)
