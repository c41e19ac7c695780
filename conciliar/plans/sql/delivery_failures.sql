-- Answers per endpoint and status code, and the invoices whose counting receipt has that code.
WITH per_code AS (
  SELECT endpoint, status_code, count(*) AS respostas, count(DISTINCT id) AS faturas,
         min(sent_at) AS primeira, max(sent_at) AS ultima
  FROM receipts GROUP BY endpoint, status_code
), counting AS (
  SELECT endpoint, status_code FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, (status_code = 200) DESC, status_code DESC, endpoint DESC) AS rn
    FROM receipts) WHERE rn = 1
), final AS (
  SELECT endpoint, status_code, count(*) AS finais FROM counting GROUP BY endpoint, status_code
)
SELECT p.endpoint, p.status_code, p.status_code = 200 AS sucesso, p.respostas, p.faturas,
       coalesce(f.finais, 0) AS finais, p.primeira, p.ultima
FROM per_code p LEFT JOIN final f ON f.endpoint = p.endpoint AND f.status_code = p.status_code
