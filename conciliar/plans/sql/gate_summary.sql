-- Per generator: current invoices, passed and skipped by the gate, units with work and in total.
WITH current_feed AS (
  SELECT id, regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS nova_uc,
         regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_pos ASC) AS rn
        FROM invoice_feed WHERE id IS NOT NULL)
  WHERE rn = 1 AND nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
    AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
    AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado') AND data_referencia IS NOT NULL
),
g AS (
  SELECT c.gen, c.nova_uc, l.status IS NULL OR l.status NOT IN ('sucesso', 'erro') AS processar
  FROM current_feed c LEFT JOIN ledger l ON l.id = c.id
)
SELECT gen, count(*) AS faturas, count(*) FILTER (WHERE processar) AS processar,
       count(*) FILTER (WHERE NOT processar) AS puladas,
       count(DISTINCT nova_uc) FILTER (WHERE processar) AS ucs_com_trabalho, count(DISTINCT nova_uc) AS ucs
FROM g GROUP BY gen
