-- Each invoice's status sequence across fetches, consecutive repeats collapsed.
WITH per_fetch AS (
  SELECT id, fetched_at, situacao_pagamento FROM (
    SELECT *, row_number() OVER (PARTITION BY id, fetched_at ORDER BY feed_pos) AS rn
    FROM invoice_feed WHERE id IS NOT NULL) WHERE rn = 1
),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS k,
         lag(situacao_pagamento) OVER (PARTITION BY id ORDER BY fetched_at) AS prev
  FROM per_fetch
)
SELECT id, min(fetched_at) AS primeira, max(fetched_at) AS ultima, count(*) AS buscas,
       list(situacao_pagamento ORDER BY fetched_at) FILTER (WHERE k = 1 OR prev IS DISTINCT FROM situacao_pagamento) AS situacoes
FROM marked GROUP BY id
