WITH search AS (
    SELECT list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower('RESTAURANTE DA SILVA'), '[\p{L}\p{Nd}]+')
    ])) AS wanted
), names AS (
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
SELECT target_field, cnpj_basico, name,
       len(list_intersect(terms, wanted)) / greatest(len(list_distinct(terms || wanted)), 1) AS score
FROM (SELECT *, (FROM search) AS wanted FROM entries)
WHERE score >= 0.3
