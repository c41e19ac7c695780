-- Per fetch: rows, rows with a unit, distinct generator spellings among actionable rows.
SELECT fetched_at,
       count(*) AS recebidas,
       count(*) FILTER (WHERE nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')) AS com_uc,
       count(DISTINCT cnpj_geradora) FILTER (
         WHERE nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
           AND cnpj_geradora <> '' AND situacao_pagamento IN ('pendente', 'a_vencer', 'vencida', 'agendado')
       ) AS geradoras
FROM invoice_feed
GROUP BY fetched_at
