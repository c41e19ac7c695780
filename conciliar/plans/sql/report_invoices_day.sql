-- Invoices processed on 2026-02-10.
SELECT row_number() OVER (ORDER BY cnpj_geradora, nova_uc, mes_referencia, id) AS posicao, id, nova_uc, mes_referencia, cnpj_geradora, status,
       coalesce(nullif(tipo_operacao, ''), 'N/A') AS tipo_operacao,
       CASE WHEN coalesce(valor, '') = '' THEN 'N/A' ELSE 'R$ ' || valor END AS valor,
       coalesce(nullif(data_vencimento, ''), 'N/A') AS data_vencimento,
       coalesce(nullif(situacao_pagamento, ''), 'N/A') AS situacao_pagamento,
       data_processamento, tentativas, coalesce(mensagem_erro, '') AS mensagem_erro
FROM ledger WHERE CAST(data_processamento AS DATE) = DATE '2026-02-10'
