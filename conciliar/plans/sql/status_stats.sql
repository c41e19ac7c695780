-- Status counts per stored generator text, plus an overall row.
SELECT cnpj_geradora, count(*) AS total, count(*) FILTER (WHERE status = 'a_verificar') AS a_verificar,
       count(*) FILTER (WHERE status = 'sucesso') AS sucesso, count(*) FILTER (WHERE status = 'erro') AS erro
FROM ledger GROUP BY cnpj_geradora
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE status = 'a_verificar'),
       count(*) FILTER (WHERE status = 'sucesso'), count(*) FILTER (WHERE status = 'erro')
FROM ledger
