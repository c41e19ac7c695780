-- Valid landed files keyed by generator, unit and month, as base64.
WITH f AS (
  SELECT *, regexp_extract(path, '^([0-9]+)/([^/]+)_([0-9]{2})_([0-9]{4})\.pdf$', ['g', 'u', 'm', 'y']) AS p
  FROM invoice_pdfs WHERE regexp_full_match(path, '([0-9]+)/([^/]+)_([0-9]{2})_([0-9]{4})\.pdf')
)
SELECT p.g AS gen, p.u AS nova_uc, p.m || '/' || p.y AS mes_referencia, to_base64(content) AS arquivo_fatura,
       'fatura_' || p.u || '_' || p.m || '/' || p.y || '.pdf' AS nome_arquivo_fatura,
       octet_length(content) AS tamanho, starts_with(hex(content), '255044462D') AS is_pdf
FROM f
