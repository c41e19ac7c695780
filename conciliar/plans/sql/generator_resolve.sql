-- Search requests split into tokens and matched against the registry.
WITH tokens AS (
  SELECT request_id, t.pos - 1 AS pos, t.token
  FROM search_requests, unnest(string_split(cnpjs, 'AND')) WITH ORDINALITY AS t(token, pos)
),
reg AS (SELECT translate(cnpj_geradora, './-', '') AS limpo, cnpj_geradora FROM generators),
j AS (
  SELECT tokens.request_id, tokens.pos, tokens.token, translate(tokens.token, './-', '') AS limpo, reg.cnpj_geradora
  FROM tokens LEFT JOIN reg ON reg.limpo = translate(tokens.token, './-', '')
)
SELECT request_id, pos, token, limpo, cnpj_geradora,
       bool_and(cnpj_geradora IS NOT NULL) OVER (PARTITION BY request_id) AS aceito
FROM j
