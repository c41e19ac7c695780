-- Tax-id spellings grouped by digits.
SELECT regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen, list_sort(list(DISTINCT cnpj_geradora)) AS grafias,
       count(*) AS linhas,
       regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') IN (SELECT regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') FROM generators) AS registrado
FROM invoice_feed WHERE cnpj_geradora IS NOT NULL AND cnpj_geradora <> ''
GROUP BY 1
