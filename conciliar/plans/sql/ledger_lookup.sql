-- The latest 50 ledger rows.
SELECT row_number() OVER (ORDER BY data_criacao DESC, id DESC) AS posicao, id, nova_uc, mes_referencia,
       cnpj_geradora, status, tipo_operacao, data_criacao, data_processamento, tentativas, mensagem_erro, log_execucao
FROM ledger ORDER BY data_criacao DESC, id DESC LIMIT 50
