-- Bare unit and tax-id digits for every feed row.
SELECT fetched_at, feed_pos, id, nova_uc,
       regexp_replace(regexp_extract(nova_uc, '^(?:[^/]*/)?([^-]*)', 1), '^[\pZ\s\x0b\x{85}]+|[\pZ\s\x0b\x{85}]+$', '', 'g') AS uc_num,
       cnpj_geradora,
       regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen
FROM invoice_feed
