-- Processing per day.
SELECT CAST(data_processamento AS DATE) AS dia, count(*) AS processadas,
       count(*) FILTER (WHERE status = 'sucesso') AS sucesso, count(*) FILTER (WHERE status = 'erro') AS erro,
       count(*) FILTER (WHERE status NOT IN ('sucesso', 'erro')) AS outras
FROM ledger WHERE data_processamento IS NOT NULL GROUP BY 1
