WITH RECURSIVE links AS (
    SELECT DISTINCT cnpj_ou_cpf_do_socio[:8] AS holder, cnpj_basico AS held
    FROM socios
    WHERE identificador_de_socio = '1' AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}')
      AND cnpj_basico IS NOT NULL
), reaches AS (
    SELECT * FROM links
    UNION
    SELECT reaches.holder, links.held FROM reaches JOIN links ON links.holder = reaches.held
)
SELECT there.holder AS cnpj_basico, min(there.held) AS ring_id, count(*) AS ring_size,
       there.holder IN (SELECT holder FROM links WHERE holder = held) AS owns_itself
FROM reaches there JOIN reaches back ON there.holder = back.held AND there.held = back.holder
GROUP BY there.holder
