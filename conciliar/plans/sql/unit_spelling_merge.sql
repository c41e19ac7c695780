-- Units written several ways under one generator.
WITH r AS (
  SELECT regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen,
         regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS uc_num, nova_uc
  FROM invoice_feed
  WHERE nova_uc IS NOT NULL AND NOT regexp_full_match(nova_uc, '[\pZ\s\x0b\x{85}]*')
    AND cnpj_geradora IS NOT NULL AND cnpj_geradora <> '' AND situacao_pagamento IS NOT NULL AND situacao_pagamento <> ''
)
SELECT gen, uc_num, list_sort(list(DISTINCT nova_uc)) AS grafias, count(*) AS linhas
FROM r GROUP BY gen, uc_num HAVING count(DISTINCT nova_uc) >= 2
