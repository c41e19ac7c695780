-- The ledger with typed amount and due date.
SELECT id, nova_uc, mes_referencia, cnpj_geradora, status, data_criacao, data_processamento, tentativas, mensagem_erro,
       CASE WHEN regexp_full_match(valor, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(valor AS DECIMAL(18,2)) END AS valor,
       CASE WHEN regexp_full_match(data_vencimento, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data_vencimento AS DATE) END AS data_vencimento,
       situacao_pagamento, tipo_operacao, log_execucao
FROM ledger
