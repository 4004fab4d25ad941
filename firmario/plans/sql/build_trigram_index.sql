WITH names AS (
    SELECT 'razao_social' AS target_field, cnpj_basico, razao_social AS name FROM empresas
    UNION SELECT 'nome_fantasia', cnpj_basico, nome_fantasia FROM estabelecimentos
    UNION SELECT 'nome_do_socio', cnpj_basico, nome_do_socio FROM socios
), entries AS (
    SELECT *, list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')
    ])) AS terms
    FROM names
    WHERE cnpj_basico IS NOT NULL AND name IS NOT NULL
)
SELECT target_field, term, count(*) AS n_entries, count(DISTINCT cnpj_basico) AS n_companies,
       sum(n_terms)::BIGINT AS sum_terms
FROM (SELECT target_field, cnpj_basico, len(terms) AS n_terms, unnest(terms) AS term FROM entries)
GROUP BY ALL
