-- First 50 to-check rows by generator, unit, month (text) and id.
SELECT row_number() OVER (ORDER BY cnpj_geradora, nova_uc, mes_referencia, id) AS posicao,
       id, nova_uc, mes_referencia, cnpj_geradora, data_criacao
FROM ledger WHERE status = 'a_verificar'
ORDER BY cnpj_geradora, nova_uc, mes_referencia, id LIMIT 50
