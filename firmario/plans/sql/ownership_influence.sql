WITH RECURSIVE links AS (
    SELECT DISTINCT cnpj_ou_cpf_do_socio[:8] AS holder, cnpj_basico AS held
    FROM socios
    WHERE identificador_de_socio = '1' AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}')
      AND cnpj_basico <> cnpj_ou_cpf_do_socio[:8]
), companies AS (
    SELECT company, count(*) FILTER (NOT owns) AS n_owners, count(*) FILTER (owns) AS n_owned
    FROM (SELECT holder AS company, true AS owns FROM links UNION ALL SELECT held, false FROM links)
    GROUP BY company
), scores AS (
    SELECT 0 AS step, company, n_owners, n_owned, 1::DOUBLE AS score FROM companies
    UNION ALL
    SELECT step + 1, company, n_owners, n_owned,
           0.15 + 0.85 * (coalesce(received, 0) + avg(if(n_owners = 0, score, 0)) OVER ())
    FROM scores
    LEFT JOIN (
        SELECT holder, sum(score / n_owners) AS received FROM scores JOIN links ON held = company GROUP BY holder
    ) ON holder = company
    WHERE step < 20
)
SELECT company AS cnpj_basico, score, n_owned FROM scores WHERE step = 20
