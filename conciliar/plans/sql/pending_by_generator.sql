-- To-check rows per generator, largest first.
SELECT row_number() OVER (ORDER BY count(*) DESC, cnpj_geradora ASC) AS posicao, cnpj_geradora, count(*) AS n
FROM ledger WHERE status = 'a_verificar' GROUP BY cnpj_geradora
