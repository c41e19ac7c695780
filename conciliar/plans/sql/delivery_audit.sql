-- Contradictions between ledger, delivery answers and feed.
WITH last AS (
  SELECT id, sent_at, status_code = 200 AS entregue, endpoint FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, (status_code = 200) DESC, status_code DESC, endpoint = 'atualizar' DESC) AS rn
    FROM receipts) WHERE rn = 1
), seen AS (
  SELECT id, fetched_at, situacao_pagamento FROM (
    SELECT *, row_number() OVER (PARTITION BY id, fetched_at ORDER BY feed_pos) AS rn FROM invoice_feed WHERE id IS NOT NULL) WHERE rn = 1
), before AS (
  SELECT s.id, s.situacao_pagamento FROM seen s JOIN last r ON r.id = s.id WHERE s.fetched_at <= r.sent_at
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
), after AS (
  SELECT s.id, s.situacao_pagamento FROM seen s JOIN last r ON r.id = s.id WHERE s.fetched_at > r.sent_at
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at) = 1
), problems AS (
  SELECT id, 'nao_registrada' AS problem FROM last WHERE entregue AND id NOT IN (SELECT id FROM ledger WHERE status = 'sucesso')
  UNION ALL
  SELECT id, 'nao_entregue' FROM ledger
  WHERE status = 'sucesso' AND tipo_operacao IN ('criada', 'atualizada', 'situacao_alterada') AND id NOT IN (SELECT id FROM last WHERE entregue)
  UNION ALL
  SELECT r.id, 'sem_efeito' FROM last r JOIN before b ON b.id = r.id JOIN after a ON a.id = r.id
  WHERE r.entregue AND r.endpoint = 'atualizar' AND a.situacao_pagamento IS NOT DISTINCT FROM b.situacao_pagamento
)
SELECT p.id, list_sort(list(p.problem)) AS problemas, any_value(r.sent_at) AS sent_at, any_value(l.status) AS status
FROM problems p LEFT JOIN last r ON r.id = p.id LEFT JOIN ledger l ON l.id = p.id
GROUP BY p.id
