-- Open amounts against the median of the unit's other months.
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
), history AS (
  SELECT regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS unit,
         data_referencia AS month,
         CASE WHEN regexp_full_match(valor, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(valor AS DECIMAL(18,2)) END AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_pos ASC) AS rn
        FROM invoice_feed WHERE id IS NOT NULL)
  WHERE rn = 1 AND nova_uc IS NOT NULL AND data_referencia IS NOT NULL
), opened AS (
  SELECT *, CASE WHEN regexp_full_match(valor, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(valor AS DECIMAL(18,2)) END AS v FROM current_feed
), compared AS (
  SELECT o.id, o.gen, o.nova_uc, o.data_referencia, o.v AS valor, count(h.v) AS n, median(CAST(h.v AS DOUBLE)) AS mediana
  FROM opened o LEFT JOIN history h ON h.unit = o.nova_uc AND h.month <> o.data_referencia AND h.v IS NOT NULL
  WHERE o.v IS NOT NULL
  GROUP BY ALL
)
SELECT *, CAST(valor AS DOUBLE) / nullif(mediana, 0) AS razao FROM compared
