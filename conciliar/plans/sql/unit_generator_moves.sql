-- Units whose billing generator changes between consecutive billing months.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_pos ASC) AS rn
  FROM invoice_feed WHERE id IS NOT NULL
), obs AS (
  SELECT id, fetched_at, feed_pos,
         regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS nova_uc,
         regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen,
         CASE WHEN regexp_full_match(data_referencia, '[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime('1/' || data_referencia, '%d/%m/%Y')::DATE END AS mes
  FROM ranked WHERE rn = 1
), kept AS (
  SELECT * FROM obs WHERE nova_uc <> '' AND gen <> '' AND mes IS NOT NULL
), per_month AS (
  SELECT nova_uc, mes, gen
  FROM (SELECT nova_uc, mes, gen,
               row_number() OVER (PARTITION BY nova_uc, mes ORDER BY fetched_at DESC, feed_pos ASC, id DESC) AS rk
        FROM kept)
  WHERE rk = 1
), seq AS (
  SELECT nova_uc, mes, gen,
         lag(gen) OVER (PARTITION BY nova_uc ORDER BY mes) AS gen_anterior,
         lag(mes) OVER (PARTITION BY nova_uc ORDER BY mes) AS mes_ant
  FROM per_month
)
SELECT nova_uc, strftime(mes, '%m/%Y') AS mes_referencia, gen_anterior, gen AS gen_nova,
       strftime(mes_ant, '%m/%Y') AS mes_anterior
FROM seq
WHERE gen_anterior IS NOT NULL AND gen_anterior <> gen
