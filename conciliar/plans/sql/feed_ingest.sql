-- The landed feed once per fetch and position, with the validity flag.
SELECT fetched_at, feed_pos, id, nova_uc, cnpj_geradora, data_vencimento, data_referencia, valor,
       situacao_pagamento, observacao, id IS NOT NULL AND data_referencia IS NOT NULL AS valid
FROM (SELECT DISTINCT * FROM invoice_feed)
