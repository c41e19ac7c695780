-- Rows a reset would move back to a_verificar: per generator (exact text) and for the whole ledger.
SELECT 'geradora' AS escopo, cnpj_geradora,
       count(*) FILTER (WHERE status = 'erro') AS resetadas,
       count(*) AS linhas
FROM ledger
GROUP BY cnpj_geradora
UNION ALL
SELECT 'todas', NULL,
       count(*) FILTER (WHERE status = 'erro'),
       count(*)
FROM ledger
