-- Rows per status value.
SELECT status, count(*) AS n FROM ledger GROUP BY status
