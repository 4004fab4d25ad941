WITH RECURSIVE links AS (
    SELECT DISTINCT cnpj_ou_cpf_do_socio[:8] AS holder, cnpj_basico AS held
    FROM socios
    WHERE identificador_de_socio = '1' AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}')
      AND cnpj_basico <> cnpj_ou_cpf_do_socio[:8]
), chains (cnpj_basico, top_owner, depth) USING KEY (cnpj_basico, top_owner) AS (
    SELECT held, holder, 1 FROM links WHERE holder NOT IN (SELECT held FROM links)
    UNION ALL
    SELECT DISTINCT held, top_owner, depth + 1
    FROM chains fresh JOIN links ON holder = cnpj_basico
    WHERE NOT EXISTS (FROM recurring.chains WHERE cnpj_basico = held AND top_owner = fresh.top_owner)
)
SELECT * FROM chains
