-- Summary of 2026-02-10.
WITH p AS (SELECT * FROM ledger WHERE CAST(data_processamento AS DATE) BETWEEN DATE '2026-02-10' AND DATE '2026-02-10'),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE status = 'sucesso') AS sucesso,
             count(*) FILTER (WHERE status = 'erro') AS erro FROM p)
SELECT DATE '2026-02-10' AS inicio, DATE '2026-02-10' AS fim, total, sucesso, erro, CASE WHEN total = 0 THEN '0%' ELSE
  ((((1000 * sucesso) // total) + CASE WHEN 2 * ((1000 * sucesso) % total) > total
        OR (2 * ((1000 * sucesso) % total) = total AND ((1000 * sucesso) // total) % 2 = 1) THEN 1 ELSE 0 END) // 10)::VARCHAR
  || '.' || ((((1000 * sucesso) // total) + CASE WHEN 2 * ((1000 * sucesso) % total) > total
        OR (2 * ((1000 * sucesso) % total) = total AND ((1000 * sucesso) // total) % 2 = 1) THEN 1 ELSE 0 END) % 10)::VARCHAR || '%' END AS taxa FROM a
