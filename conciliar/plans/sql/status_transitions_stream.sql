-- Status changes between an invoice's consecutive fetches (lowest position per fetch).
WITH per_fetch AS (
  SELECT id, fetched_at, situacao_pagamento FROM (
    SELECT *, row_number() OVER (PARTITION BY id, fetched_at ORDER BY feed_pos) AS rn
    FROM invoice_feed WHERE id IS NOT NULL) WHERE rn = 1
), seq AS (
  SELECT id, fetched_at, situacao_pagamento AS para,
         lag(situacao_pagamento) OVER (PARTITION BY id ORDER BY fetched_at) AS de,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS k
  FROM per_fetch
)
SELECT id, fetched_at, de, para FROM seq WHERE k > 1 AND de IS DISTINCT FROM para
