WITH search AS (
    SELECT list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower('ACADEMIA SMART FIT'), '[\p{L}\p{Nd}]+')
    ])) AS wanted
), companies AS (
    SELECT cnpj_basico, razao_social, list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(razao_social), '[\p{L}\p{Nd}]+')
    ])) AS terms
    FROM empresas
), pairs AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, razao_social, telefone1, correio_eletronico AS email,
           len(list_intersect(terms, wanted)) / greatest(len(list_distinct(terms || wanted)), 1) AS score
    FROM (SELECT *, (FROM search) AS wanted FROM companies) JOIN estabelecimentos USING (cnpj_basico)
    WHERE score >= 0.3
)
SELECT row_number() OVER (
           ORDER BY score DESC, cnpj_basico, cnpj_ordem, cnpj_dv, razao_social, telefone1, email
       )::INT AS place, *
FROM pairs
QUALIFY place <= 10
