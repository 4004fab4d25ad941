WITH RECURSIVE memberships AS (
    SELECT DISTINCT cnpj_basico, [nome_do_socio, cnpj_ou_cpf_do_socio] AS person
    FROM socios
    WHERE identificador_de_socio = '2' AND cnpj_basico || nome_do_socio || cnpj_ou_cpf_do_socio IS NOT NULL
), links AS (
    SELECT DISTINCT cnpj_ou_cpf_do_socio[:8] AS holder, cnpj_basico AS held
    FROM socios
    WHERE identificador_de_socio = '1' AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}')
      AND cnpj_basico IS NOT NULL
), ties AS (
    SELECT holder AS a, held AS b FROM links
    UNION SELECT cnpj_basico, min(cnpj_basico) OVER (PARTITION BY person) FROM memberships
), neighbours AS (
    SELECT a, b FROM ties UNION SELECT b, a FROM ties
), companies AS (
    SELECT cnpj_basico FROM socios WHERE cnpj_basico IS NOT NULL UNION SELECT holder FROM links
), smallest (cnpj_basico, group_id) USING KEY (cnpj_basico) AS (
    SELECT cnpj_basico, cnpj_basico FROM companies
    UNION ALL
    SELECT b, min(fresh.group_id)
    FROM smallest fresh
    JOIN neighbours ON a = fresh.cnpj_basico
    JOIN recurring.smallest known ON known.cnpj_basico = b
    WHERE fresh.group_id < known.group_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest
