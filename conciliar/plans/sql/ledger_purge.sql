-- Ledger without sucesso rows processed before 2025-12-01.
SELECT * FROM ledger
WHERE NOT coalesce(status = 'sucesso' AND data_processamento < TIMESTAMP '2025-12-01 00:00:00', false)
