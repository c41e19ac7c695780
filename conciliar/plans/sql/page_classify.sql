-- Page state and latest capture per generator and unit.
SELECT page_id, regexp_replace(cnpj_geradora, '[^0-9]', '', 'g') AS gen, nova_uc,
       CASE WHEN contains(lower(html), 'access denied')
              OR contains(lower(regexp_extract(html, '(?is)<title[^>]*>(.*?)</title', 1)), 'acesso negado')
              OR contains(url, '/logout') THEN 'blocked'
            WHEN contains(html, 'Bem-vindo à esta nova conta') THEN 'empty'
            ELSE 'ok' END AS estado,
       row_number() OVER (PARTITION BY regexp_replace(cnpj_geradora, '[^0-9]', '', 'g'), nova_uc
                          ORDER BY captured_at DESC, page_id DESC) = 1 AS atual
FROM portal_pages
