-- Counting receipt per invoice.
SELECT id, recibos, status_code, endpoint, sent_at, status_code = 200 AS entregue FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS recibos,
         row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, (status_code = 200) DESC, status_code DESC, endpoint DESC) AS rn
  FROM receipts) WHERE rn = 1
