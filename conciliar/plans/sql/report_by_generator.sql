-- Per generator on 2026-02-10.
WITH a AS (SELECT cnpj_geradora, count(*) AS total, count(*) FILTER (WHERE status = 'sucesso') AS sucesso
           FROM ledger WHERE CAST(data_processamento AS DATE) = DATE '2026-02-10' GROUP BY cnpj_geradora)
SELECT cnpj_geradora, total, sucesso, total - sucesso AS erro, CASE WHEN total = 0 THEN '0%' ELSE
  ((((1000 * sucesso) // total) + CASE WHEN 2 * ((1000 * sucesso) % total) > total
        OR (2 * ((1000 * sucesso) % total) = total AND ((1000 * sucesso) // total) % 2 = 1) THEN 1 ELSE 0 END) // 10)::VARCHAR
  || '.' || ((((1000 * sucesso) // total) + CASE WHEN 2 * ((1000 * sucesso) % total) > total
        OR (2 * ((1000 * sucesso) % total) = total AND ((1000 * sucesso) // total) % 2 = 1) THEN 1 ELSE 0 END) % 10)::VARCHAR || '%' END AS taxa FROM a
