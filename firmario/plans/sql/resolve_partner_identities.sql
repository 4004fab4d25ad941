WITH RECURSIVE persons AS (
    SELECT cnpj_ou_cpf_do_socio AS document, nome_do_socio AS name, cnpj_basico,
           count(*) OVER (PARTITION BY cnpj_ou_cpf_do_socio, nome_do_socio) AS n_uses
    FROM socios
    WHERE identificador_de_socio = '2' AND nome_do_socio || cnpj_ou_cpf_do_socio IS NOT NULL
), sets AS (
    SELECT *, list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')
    ])) AS terms
    FROM (SELECT DISTINCT document, name FROM persons)
), postings AS (
    SELECT document, name, len(terms) AS n, unnest(terms) AS term FROM sets
), pairs AS (
    SELECT document, a.name AS name_a, b.name AS name_b, count(*) / (a.n + b.n - count(*)) AS score
    FROM postings a JOIN postings b USING (document, term)
    WHERE a.name < b.name
    GROUP BY document, a.name, b.name, a.n, b.n
    HAVING score >= 0.6
), spellings AS (
    SELECT DISTINCT document, name AS own, name FROM persons
    UNION
    SELECT document, own, if(name = name_a, name_b, name_a)
    FROM spellings JOIN pairs USING (document)
    WHERE name IN (name_a, name_b)
)
SELECT own AS nome_do_socio, document AS cnpj_ou_cpf_do_socio, first(name ORDER BY n_uses DESC, name) AS canonical_name,
       count(DISTINCT name) AS n_spellings, count(DISTINCT cnpj_basico) AS n_companies
FROM spellings JOIN persons USING (document, name)
GROUP BY own, document
