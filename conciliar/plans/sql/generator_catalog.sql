-- Registered generators with document name and registry size.
SELECT ordem, nome, cnpj_geradora, regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') || '.json' AS arquivo,
       count(*) OVER () AS total
FROM generators
