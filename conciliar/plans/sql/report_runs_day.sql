-- Runs of 2026-02-10 with durations.
WITH runs AS (
  SELECT * EXCLUDE (id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY data_execucao, cnpj_geradora, nova_uc
                                 ORDER BY data_hora_inicio DESC, id DESC) AS rn FROM unit_runs)
  WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY cnpj_geradora, nova_uc) AS posicao, cnpj_geradora, nova_uc, total_faturas,
       faturas_sucesso, faturas_erro, faturas_puladas, status_execucao, data_hora_inicio, data_hora_fim,
       CASE WHEN data_hora_fim IS NULL THEN 'N/A' ELSE
  CASE WHEN CAST(floor(CAST(floor((epoch_us(data_hora_fim) - epoch_us(data_hora_inicio)) / 1000000.0) AS BIGINT) / 86400.0) AS BIGINT) = 0 THEN '' ELSE CAST(floor(CAST(floor((epoch_us(data_hora_fim) - epoch_us(data_hora_inicio)) / 1000000.0) AS BIGINT) / 86400.0) AS BIGINT)::VARCHAR || CASE WHEN abs(CAST(floor(CAST(floor((epoch_us(data_hora_fim) - epoch_us(data_hora_inicio)) / 1000000.0) AS BIGINT) / 86400.0) AS BIGINT)) = 1 THEN ' day, ' ELSE ' days, ' END END
  || printf('%d:%02d:%02d', (CAST(floor((epoch_us(data_hora_fim) - epoch_us(data_hora_inicio)) / 1000000.0) AS BIGINT) - 86400 * CAST(floor(CAST(floor((epoch_us(data_hora_fim) - epoch_us(data_hora_inicio)) / 1000000.0) AS BIGINT) / 86400.0) AS BIGINT)) // 3600, ((CAST(floor((epoch_us(data_hora_fim) - epoch_us(data_hora_inicio)) / 1000000.0) AS BIGINT) - 86400 * CAST(floor(CAST(floor((epoch_us(data_hora_fim) - epoch_us(data_hora_inicio)) / 1000000.0) AS BIGINT) / 86400.0) AS BIGINT)) % 3600) // 60, (CAST(floor((epoch_us(data_hora_fim) - epoch_us(data_hora_inicio)) / 1000000.0) AS BIGINT) - 86400 * CAST(floor(CAST(floor((epoch_us(data_hora_fim) - epoch_us(data_hora_inicio)) / 1000000.0) AS BIGINT) / 86400.0) AS BIGINT)) % 60) END AS duracao
FROM runs WHERE data_execucao = DATE '2026-02-10'
