-- A purge at 2026-03-01 with 90 days: its cutoff, rows deleted and rows kept.
SELECT 90 AS dias,
       TIMESTAMP '2025-12-01 00:00:00' AS corte,
       count(*) FILTER (WHERE coalesce(status = 'sucesso' AND data_processamento < TIMESTAMP '2025-12-01 00:00:00', false)) AS removidas,
       count(*) FILTER (WHERE NOT coalesce(status = 'sucesso' AND data_processamento < TIMESTAMP '2025-12-01 00:00:00', false)) AS mantidas
FROM ledger
