-- Operations of 2026-02-10.
WITH p AS (SELECT coalesce(nullif(tipo_operacao, ''), 'Não registrado') AS tipo_operacao FROM ledger
           WHERE CAST(data_processamento AS DATE) = DATE '2026-02-10')
SELECT row_number() OVER (ORDER BY tipo_operacao) AS ordem, tipo_operacao, count(*) AS n FROM p GROUP BY tipo_operacao
