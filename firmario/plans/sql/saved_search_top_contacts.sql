WITH searches AS (
    SELECT search_id, target_field, list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(query_text), '[\p{L}\p{Nd}]+')
    ])) AS wanted
    FROM saved_searches
    WHERE kind = 'fuzzy'
), companies AS (
    SELECT cnpj_basico, razao_social, list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(razao_social), '[\p{L}\p{Nd}]+')
    ])) AS terms
    FROM empresas
), hits AS (
    SELECT search_id, cnpj_basico, razao_social,
           len(list_intersect(terms, wanted)) / greatest(len(list_distinct(terms || wanted)), 1) AS score
    FROM searches JOIN companies ON target_field = 'razao_social'
    WHERE score >= 0.3
)
SELECT search_id, row_number() OVER (
           PARTITION BY search_id
           ORDER BY score DESC, cnpj_basico, cnpj_ordem, cnpj_dv, razao_social, telefone1, correio_eletronico
       )::INT AS place,
       cnpj_basico, cnpj_ordem, cnpj_dv, razao_social, telefone1, correio_eletronico AS email, score
FROM hits JOIN estabelecimentos USING (cnpj_basico)
QUALIFY place <= 10
