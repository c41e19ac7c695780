-- Per search request: accepted, unknown tokens, and eligible current invoices it would start.
WITH tokens AS (
  SELECT request_id, t.pos AS pos, t.token
  FROM search_requests, unnest(string_split(cnpjs, 'AND')) WITH ORDINALITY AS t(token, pos)
),
reg AS (SELECT translate(cnpj_geradora, './-', '') AS limpo, cnpj_geradora FROM generators),
j AS (SELECT tokens.*, reg.cnpj_geradora FROM tokens LEFT JOIN reg ON reg.limpo = translate(tokens.token, './-', '')),
req AS (
  SELECT request_id, bool_and(cnpj_geradora IS NOT NULL) AS aceito,
         coalesce(list(token ORDER BY pos) FILTER (WHERE cnpj_geradora IS NULL), []) AS desconhecidos
  FROM j GROUP BY request_id
),
current_feed AS (
  SELECT id, regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_pos ASC) AS rn
        FROM invoice_feed WHERE id IS NOT NULL)
  WHERE rn = 1 AND nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
    AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
    AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado') AND data_referencia IS NOT NULL
),
eligible AS (
  SELECT c.gen FROM current_feed c LEFT JOIN ledger l ON l.id = c.id
  WHERE l.status IS NULL OR l.status NOT IN ('sucesso', 'erro')
),
gens AS (SELECT DISTINCT request_id, regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen FROM j WHERE cnpj_geradora IS NOT NULL)
SELECT req.request_id, req.aceito, req.desconhecidos,
       CASE WHEN req.aceito THEN (SELECT count(*) FROM eligible e WHERE e.gen IN (SELECT g.gen FROM gens g WHERE g.request_id = req.request_id)) ELSE 0 END AS faturas
FROM req
