-- Every erro row back to a_verificar without message.
SELECT id, nova_uc, mes_referencia, cnpj_geradora,
       CASE WHEN status = 'erro' THEN 'a_verificar' ELSE status END AS status,
       data_criacao, data_processamento, tentativas,
       CASE WHEN status = 'erro' THEN NULL ELSE mensagem_erro END AS mensagem_erro,
       valor, data_vencimento, situacao_pagamento, tipo_operacao, log_execucao
FROM ledger
