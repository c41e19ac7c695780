-- One run per day, generator and unit: the latest start, then the highest id.
WITH runs AS (
  SELECT * EXCLUDE (id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY data_execucao, cnpj_geradora, nova_uc
                                 ORDER BY data_hora_inicio DESC, id DESC) AS rn FROM unit_runs)
  WHERE rn = 1
)
SELECT data_execucao, cnpj_geradora, nova_uc, total_faturas, faturas_sucesso, faturas_erro, faturas_puladas,
       status_execucao, data_hora_inicio, data_hora_fim FROM runs
