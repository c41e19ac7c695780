-- Registered generators that succeeded (no blocked unit with work) and failed, rate and overall result.
WITH current_feed AS (
  SELECT id, regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS nova_uc,
         regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_pos ASC) AS rn
        FROM invoice_feed WHERE id IS NOT NULL)
  WHERE rn = 1 AND nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
    AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
    AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado')
    AND data_referencia IS NOT NULL
), eligible AS (
  SELECT c.id, c.gen, c.nova_uc
  FROM current_feed c LEFT JOIN ledger l ON l.id = c.id
  WHERE l.status IS NULL OR l.status NOT IN ('sucesso', 'erro')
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
, blocked AS (
  SELECT DISTINCT e.gen
  FROM eligible e JOIN latest p ON p.gen = e.gen AND p.nova_uc = e.nova_uc
  WHERE p.estado = 'blocked'
), a AS (
  SELECT count(*) FILTER (WHERE b.gen IS NULL) AS sucesso, count(*) FILTER (WHERE b.gen IS NOT NULL) AS falha
  FROM generators g LEFT JOIN blocked b ON b.gen = regexp_replace(g.cnpj_geradora, '[^0-9]', '', 'g')
), t AS (
  SELECT sucesso, falha, sucesso + falha AS total,
         (1000 * sucesso) // nullif(sucesso + falha, 0) AS q, (1000 * sucesso) % nullif(sucesso + falha, 0) AS r
  FROM a
)
SELECT sucesso, falha,
       CASE WHEN total = 0 THEN '0%' ELSE
         ((q + CASE WHEN 2 * r > total OR (2 * r = total AND q % 2 = 1) THEN 1 ELSE 0 END) // 10)::VARCHAR || '.' ||
         ((q + CASE WHEN 2 * r > total OR (2 * r = total AND q % 2 = 1) THEN 1 ELSE 0 END) % 10)::VARCHAR || '%' END AS taxa,
       sucesso >= 1 AS geral
FROM t
