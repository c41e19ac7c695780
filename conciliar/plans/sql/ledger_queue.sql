-- To-check rows per generator by unit, month (text) and id.
SELECT cnpj_geradora,
       row_number() OVER (PARTITION BY cnpj_geradora ORDER BY nova_uc, mes_referencia, id) AS posicao,
       id, nova_uc, mes_referencia, status
FROM ledger WHERE status = 'a_verificar'
