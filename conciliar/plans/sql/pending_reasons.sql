-- The first obstacle of every unfinished ledger row.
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
), latest AS (
  SELECT gen, nova_uc, estado FROM (
    SELECT regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen, nova_uc,
           CASE WHEN contains(lower(html), 'access denied')
                  OR contains(lower(regexp_extract(html, '(?is)<title[^>]*>(.*?)</title', 1)), 'acesso negado')
                  OR contains(url, '/logout') THEN 'blocked'
                WHEN contains(html, 'Bem-vindo à esta nova conta') THEN 'empty'
                ELSE 'ok' END AS estado,
           row_number() OVER (PARTITION BY regexp_replace(cnpj_geradora, '[^0-9]', '', 'g'), nova_uc
                              ORDER BY captured_at DESC, page_id DESC) AS rk
    FROM portal_pages)
  WHERE rk = 1
)
SELECT l.id, regexp_replace(l.cnpj_geradora, '[^0-9]', '', 'g') AS gen, l.status, l.data_criacao,
       CASE WHEN l.id NOT IN (SELECT id FROM invoice_feed WHERE id IS NOT NULL) THEN 'ausente'
            WHEN c.id IS NULL THEN 'nao_acionavel'
            WHEN c.gen NOT IN (SELECT regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') FROM generators) THEN 'geradora_fora'
            WHEN l.status = 'erro' THEN 'erro'
            WHEN p.estado = 'blocked' THEN 'bloqueada'
            WHEN p.estado IS NULL THEN 'sem_pagina'
            ELSE 'pronta' END AS motivo
FROM ledger l LEFT JOIN current_feed c ON c.id = l.id
LEFT JOIN latest p ON p.gen = c.gen AND p.nova_uc = c.nova_uc
WHERE l.status <> 'sucesso'
